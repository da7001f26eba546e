SELECT service_category, sum_prev, sum_cur, rows_prev, rows_cur, avg_prev, avg_cur,
  sum_cur - sum_prev AS d_sum, rows_cur - rows_prev AS d_rows, avg_cur - avg_prev AS d_avg,
  row_number() OVER (ORDER BY sum_cur - sum_prev, service_category) AS rank
FROM (
  SELECT service_category, sum_prev, sum_cur, rows_prev, rows_cur,
    CAST(sum_prev AS DOUBLE) / nullif(rows_prev, 0) AS avg_prev,
    CAST(sum_cur AS DOUBLE) / nullif(rows_cur, 0) AS avg_cur
  FROM (
    SELECT service_category,
      coalesce(sum(paid_amount) FILTER (WHERE month = DATE '2023-10-01'), 0) AS sum_prev,
      coalesce(sum(paid_amount) FILTER (WHERE month = DATE '2023-11-01'), 0) AS sum_cur,
      count(*) FILTER (WHERE month = DATE '2023-10-01') AS rows_prev,
      count(*) FILTER (WHERE month = DATE '2023-11-01') AS rows_cur
    FROM clean
    WHERE month IN (DATE '2023-10-01', DATE '2023-11-01') AND paid_amount > 0
    GROUP BY service_category
  )
)
QUALIFY rank <= 15
