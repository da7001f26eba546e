SELECT coalesce(
    max(month) FILTER (WHERE month = DATE '2023-10-01'),
    max(month) FILTER (WHERE month_rank = 3)
  ) AS month_prev,
  max(month) FILTER (WHERE month = DATE '2023-11-01') AS month_cur
FROM months
