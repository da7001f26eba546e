WITH feat AS (
  SELECT payer, month, net_t, net_lag1, mom_t, ma3_t, share_t,
    coalesce(sum(share_t * share_t) OVER (PARTITION BY month), 0) AS hhi_t,
    sin(2 * pi() * month(month) / 12) AS sin_m,
    cos(2 * pi() * month(month) / 12) AS cos_m,
    CASE WHEN coalesce(fell, FALSE) THEN 1.0 ELSE 0.0 END AS label
  FROM (
    SELECT payer, month,
      CAST(net AS DOUBLE) AS net_t,
      CAST(lag(net) OVER w AS DOUBLE) AS net_lag1,
      CAST(net AS DOUBLE) / nullif(CAST(lag(net) OVER w AS DOUBLE), 0) - 1 AS mom_t,
      CAST(sum(net) OVER f3 AS DOUBLE) / count(*) OVER f3 AS ma3_t,
      CAST(net AS DOUBLE) / nullif(CAST(sum(net) OVER (PARTITION BY month) AS DOUBLE), 0) AS share_t,
      CASE WHEN net = 0 THEN lead(net) OVER w < 0
           ELSE CAST(lead(net) OVER w AS DOUBLE) / CAST(net AS DOUBLE) - 1 < -0.3 END AS fell
    FROM payer_panel
    WINDOW w AS (PARTITION BY payer ORDER BY month),
      f3 AS (PARTITION BY payer ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
  )
), train AS (
  SELECT *, count(*) OVER (PARTITION BY payer) AS n_train
  FROM feat
  WHERE net_t IS NOT NULL AND net_lag1 IS NOT NULL AND mom_t IS NOT NULL AND ma3_t IS NOT NULL
    AND share_t IS NOT NULL AND hhi_t IS NOT NULL AND sin_m IS NOT NULL AND cos_m IS NOT NULL
), score AS (
  SELECT payer, month, net_t, net_lag1, mom_t, ma3_t, share_t, hhi_t, sin_m, cos_m,
    CAST(month + INTERVAL 1 MONTH AS DATE) AS forecast_month
  FROM feat WHERE month = (SELECT max(month) FROM months)
)
SELECT payer, label, count(*) AS rows, CAST(any_value(n_train) AS DOUBLE) / (2 * count(*)) AS weight
FROM train GROUP BY payer, label
