WITH nets AS (
  SELECT payer,
    coalesce(sum(paid_amount) FILTER (WHERE month = DATE '2023-10-01'), 0) AS net_prev,
    coalesce(sum(paid_amount) FILTER (WHERE month = DATE '2023-11-01'), 0) AS net_cur
  FROM clean
  WHERE month IN (DATE '2023-10-01', DATE '2023-11-01')
  GROUP BY payer
), totals AS (
  SELECT CAST(sum(net_prev) AS DOUBLE) AS t_prev, CAST(sum(net_cur) AS DOUBLE) AS t_cur FROM nets
), shares AS (
  SELECT *, CAST(net_prev AS DOUBLE) / nullif(t_prev, 0) AS share_prev,
    CAST(net_cur AS DOUBLE) / nullif(t_cur, 0) AS share_cur
  FROM nets, totals
)
SELECT payer, net_prev, net_cur, share_prev, share_cur, share_cur - share_prev AS share_change,
  share_prev * (t_cur - t_prev) AS volume_effect,
  (share_cur - share_prev) * t_cur AS mix_effect,
  coalesce(sum(share_prev * share_prev) OVER (), 0) AS hhi_prev,
  coalesce(sum(share_cur * share_cur) OVER (), 0) AS hhi_cur
FROM shares
