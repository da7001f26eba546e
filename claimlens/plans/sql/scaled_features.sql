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
), stats AS (
  SELECT payer,
    avg(net_t) AS mean_net_t, stddev_pop(net_t) AS sd_net_t,
    avg(net_lag1) AS mean_net_lag1, stddev_pop(net_lag1) AS sd_net_lag1,
    avg(mom_t) AS mean_mom_t, stddev_pop(mom_t) AS sd_mom_t,
    avg(ma3_t) AS mean_ma3_t, stddev_pop(ma3_t) AS sd_ma3_t,
    avg(share_t) AS mean_share_t, stddev_pop(share_t) AS sd_share_t,
    avg(hhi_t) AS mean_hhi_t, stddev_pop(hhi_t) AS sd_hhi_t,
    avg(sin_m) AS mean_sin_m, stddev_pop(sin_m) AS sd_sin_m,
    avg(cos_m) AS mean_cos_m, stddev_pop(cos_m) AS sd_cos_m,
    count(*) AS n
  FROM train GROUP BY payer
), rows AS (
  SELECT payer, month, 'train' AS role, net_t, net_lag1, mom_t, ma3_t, share_t, hhi_t, sin_m, cos_m FROM train
  UNION ALL
  SELECT payer, month, 'score', net_t, net_lag1, mom_t, ma3_t, share_t, hhi_t, sin_m, cos_m FROM score
  WHERE payer IN (SELECT payer FROM stats)
)
SELECT r.payer, r.month, r.role,
  CASE WHEN u.net_t IS NOT NULL THEN (r.net_t - s.mean_net_t) / CASE WHEN s.sd_net_t <= s.n * 2.2e-16 * abs(s.mean_net_t) THEN 1.0 ELSE s.sd_net_t END END AS z_net_t,
  CASE WHEN u.net_lag1 IS NOT NULL THEN (r.net_lag1 - s.mean_net_lag1) / CASE WHEN s.sd_net_lag1 <= s.n * 2.2e-16 * abs(s.mean_net_lag1) THEN 1.0 ELSE s.sd_net_lag1 END END AS z_net_lag1,
  CASE WHEN u.mom_t IS NOT NULL THEN (r.mom_t - s.mean_mom_t) / CASE WHEN s.sd_mom_t <= s.n * 2.2e-16 * abs(s.mean_mom_t) THEN 1.0 ELSE s.sd_mom_t END END AS z_mom_t,
  CASE WHEN u.ma3_t IS NOT NULL THEN (r.ma3_t - s.mean_ma3_t) / CASE WHEN s.sd_ma3_t <= s.n * 2.2e-16 * abs(s.mean_ma3_t) THEN 1.0 ELSE s.sd_ma3_t END END AS z_ma3_t,
  CASE WHEN u.share_t IS NOT NULL THEN (r.share_t - s.mean_share_t) / CASE WHEN s.sd_share_t <= s.n * 2.2e-16 * abs(s.mean_share_t) THEN 1.0 ELSE s.sd_share_t END END AS z_share_t,
  CASE WHEN u.hhi_t IS NOT NULL THEN (r.hhi_t - s.mean_hhi_t) / CASE WHEN s.sd_hhi_t <= s.n * 2.2e-16 * abs(s.mean_hhi_t) THEN 1.0 ELSE s.sd_hhi_t END END AS z_hhi_t,
  CASE WHEN u.sin_m IS NOT NULL THEN (r.sin_m - s.mean_sin_m) / CASE WHEN s.sd_sin_m <= s.n * 2.2e-16 * abs(s.mean_sin_m) THEN 1.0 ELSE s.sd_sin_m END END AS z_sin_m,
  CASE WHEN u.cos_m IS NOT NULL THEN (r.cos_m - s.mean_cos_m) / CASE WHEN s.sd_cos_m <= s.n * 2.2e-16 * abs(s.mean_cos_m) THEN 1.0 ELSE s.sd_cos_m END END AS z_cos_m
FROM rows r JOIN stats s USING (payer) JOIN score u USING (payer)
