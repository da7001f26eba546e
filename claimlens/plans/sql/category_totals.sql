SELECT service_category, net, row_number() OVER (ORDER BY net DESC, service_category) AS rank
FROM (SELECT service_category, coalesce(sum(paid_amount), 0) AS net FROM clean GROUP BY 1)
