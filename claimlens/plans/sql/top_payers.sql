WITH top AS (
  SELECT payer, CAST(coalesce(sum(paid_amount), 0) AS DECIMAL(28, 2)) AS total,
    row_number() OVER (ORDER BY coalesce(sum(paid_amount), 0) DESC, payer) AS rank
  FROM clean
  WHERE month IN (SELECT month FROM months WHERE month_rank <= 12)
  GROUP BY payer
  QUALIFY rank <= 3
)
SELECT payer, total, rank FROM top
