SELECT service_category, count(*) AS rows FROM clean GROUP BY service_category
