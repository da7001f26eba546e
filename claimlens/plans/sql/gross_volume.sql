SELECT month, service_category, sum(paid_amount) AS sum_pos, count(*) AS rows,
  CAST(sum(paid_amount) AS DOUBLE) / count(*) AS avg_pos
FROM clean
WHERE paid_amount > 0
GROUP BY month, service_category
