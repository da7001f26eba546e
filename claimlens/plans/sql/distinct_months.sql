SELECT month, count(*) AS rows, row_number() OVER (ORDER BY month DESC) AS rank
FROM clean
GROUP BY month
