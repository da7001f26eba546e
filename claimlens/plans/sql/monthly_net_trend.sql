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
)
SELECT month, pos, neg, net, net_ma3 FROM w WHERE month < (SELECT max(month) FROM t)
