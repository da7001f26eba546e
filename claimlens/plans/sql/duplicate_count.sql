SELECT coalesce(sum(copies - 1), 0) AS duplicate_rows
FROM (SELECT *, count(*) AS copies FROM clean GROUP BY ALL)
