SELECT max(month) AS latest_month, CAST(max(month) + INTERVAL 1 MONTH AS DATE) AS forecast_month
FROM months
