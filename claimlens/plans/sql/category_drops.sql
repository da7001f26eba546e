SELECT service_category, net_prev, net_cur, delta,
  row_number() OVER (ORDER BY delta ASC, service_category) AS rank
FROM (
  SELECT service_category,
    coalesce(sum(paid_amount) FILTER (WHERE month = DATE '2023-10-01'), 0) AS net_prev,
    coalesce(sum(paid_amount) FILTER (WHERE month = DATE '2023-11-01'), 0) AS net_cur,
    coalesce(sum(paid_amount) FILTER (WHERE month = DATE '2023-11-01'), 0)
      - coalesce(sum(paid_amount) FILTER (WHERE month = DATE '2023-10-01'), 0) AS delta
  FROM clean
  WHERE month IN (DATE '2023-10-01', DATE '2023-11-01')
  GROUP BY service_category
)
QUALIFY rank <= 15
