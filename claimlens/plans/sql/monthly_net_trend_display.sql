WITH t AS (
  SELECT month,
    coalesce(sum(paid_amount) FILTER (WHERE paid_amount > 0), 0) AS pos,
    coalesce(sum(-paid_amount) FILTER (WHERE paid_amount < 0), 0) AS neg,
    coalesce(sum(paid_amount), 0) AS net
  FROM clean GROUP BY month
), w AS (
  SELECT *, CAST(sum(net) OVER f AS DOUBLE) / count(*) OVER f AS net_ma3
  FROM t
  WINDOW f AS (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
), trend AS (
  SELECT * FROM w WHERE month < (SELECT max(month) FROM t)
)
SELECT strftime(month, '%Y-%m') AS month,
  CAST(round_even(CAST(pos AS DOUBLE), 0) AS BIGINT) AS pos,
  CAST(round_even(CAST(neg AS DOUBLE), 0) AS BIGINT) AS neg,
  CAST(round_even(CAST(net AS DOUBLE), 0) AS BIGINT) AS net,
  CAST(round_even(net_ma3, 0) AS BIGINT) AS net_ma3
FROM trend
ORDER BY trend.month DESC
LIMIT 12
