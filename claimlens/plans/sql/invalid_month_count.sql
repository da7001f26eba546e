SELECT count(*) AS rows_read, count(*) FILTER (WHERE month IS NULL) AS invalid_months
FROM parsed
