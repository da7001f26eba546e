SELECT * FROM (
SELECT 'drop' AS direction, claim_specialty, net_prev, net_cur, delta,
  row_number() OVER (ORDER BY delta ASC, claim_specialty) AS rank
FROM (
  SELECT claim_specialty,
    coalesce(sum(paid_amount) FILTER (WHERE month = DATE '2023-10-01'), 0) AS net_prev,
    coalesce(sum(paid_amount) FILTER (WHERE month = DATE '2023-11-01'), 0) AS net_cur,
    coalesce(sum(paid_amount) FILTER (WHERE month = DATE '2023-11-01'), 0)
      - coalesce(sum(paid_amount) FILTER (WHERE month = DATE '2023-10-01'), 0) AS delta
  FROM clean
  WHERE month IN (DATE '2023-10-01', DATE '2023-11-01')
  GROUP BY claim_specialty
)
QUALIFY rank <= 15
)
UNION ALL
SELECT * FROM (
SELECT 'gain' AS direction, claim_specialty, net_prev, net_cur, delta,
  row_number() OVER (ORDER BY delta DESC, claim_specialty) AS rank
FROM (
  SELECT claim_specialty,
    coalesce(sum(paid_amount) FILTER (WHERE month = DATE '2023-10-01'), 0) AS net_prev,
    coalesce(sum(paid_amount) FILTER (WHERE month = DATE '2023-11-01'), 0) AS net_cur,
    coalesce(sum(paid_amount) FILTER (WHERE month = DATE '2023-11-01'), 0)
      - coalesce(sum(paid_amount) FILTER (WHERE month = DATE '2023-10-01'), 0) AS delta
  FROM clean
  WHERE month IN (DATE '2023-10-01', DATE '2023-11-01')
  GROUP BY claim_specialty
)
QUALIFY rank <= 15
)
