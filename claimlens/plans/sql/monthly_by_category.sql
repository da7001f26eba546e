SELECT mo.month, c.service_category, coalesce(s.net, 0) AS net
FROM months mo
CROSS JOIN (SELECT DISTINCT service_category FROM clean) c
LEFT JOIN (
  SELECT month, service_category, sum(paid_amount) AS net FROM clean GROUP BY ALL
) s ON s.month = mo.month AND s.service_category = c.service_category
