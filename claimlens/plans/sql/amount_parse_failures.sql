SELECT paid_n AS paid_raw, count(*) AS rows
FROM clean_all
WHERE paid_amount IS NULL
GROUP BY paid_n
