WITH cat AS (
  SELECT service_category,
    row_number() OVER (ORDER BY
      coalesce(sum(paid_amount) FILTER (WHERE month = DATE '2023-11-01'), 0)
      - coalesce(sum(paid_amount) FILTER (WHERE month = DATE '2023-10-01'), 0),
      service_category) AS category_rank
  FROM clean
  WHERE month IN (DATE '2023-10-01', DATE '2023-11-01')
  GROUP BY service_category
  QUALIFY category_rank <= 3
), spec AS (
  SELECT service_category, claim_specialty,
    coalesce(sum(paid_amount) FILTER (WHERE month = DATE '2023-11-01'), 0)
      - coalesce(sum(paid_amount) FILTER (WHERE month = DATE '2023-10-01'), 0) AS delta
  FROM clean
  WHERE month IN (DATE '2023-10-01', DATE '2023-11-01')
  GROUP BY service_category, claim_specialty
)
SELECT s.service_category, c.category_rank, s.claim_specialty, s.delta,
  row_number() OVER (PARTITION BY s.service_category ORDER BY s.delta, s.claim_specialty) AS rank
FROM spec s JOIN cat c USING (service_category)
QUALIFY rank <= 15
