SELECT month_n AS month_raw, min(month) AS month, count(*) AS rows
FROM parsed
GROUP BY month_n
