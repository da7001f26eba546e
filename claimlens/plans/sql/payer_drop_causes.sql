WITH series AS (
  SELECT payer, month, net, lag(month) OVER w AS month_prev, lag(net) OVER w AS before
  FROM payer_panel WINDOW w AS (PARTITION BY payer ORDER BY month)
), falls AS (
  SELECT * FROM series
  WHERE month < (SELECT max(month) FROM months) AND net < before
    AND CASE WHEN before = 0 THEN net < 0 ELSE CAST(net AS DOUBLE) / CAST(before AS DOUBLE) - 1 < -0.3 END
), changes AS (
  SELECT f.payer, f.month, f.month_prev, c.service_category, c.claim_specialty,
    coalesce(sum(c.paid_amount) FILTER (WHERE c.month = f.month_prev), 0) AS net_prev,
    coalesce(sum(c.paid_amount) FILTER (WHERE c.month = f.month), 0) AS net_cur,
    f.net - f.before AS payer_delta
  FROM falls f JOIN clean c ON c.payer = f.payer AND c.month IN (f.month, f.month_prev)
  GROUP BY ALL
)
SELECT payer, month, month_prev, service_category, claim_specialty, net_prev, net_cur,
  net_cur - net_prev AS delta,
  row_number() OVER (PARTITION BY payer, month ORDER BY net_cur - net_prev, service_category, claim_specialty) AS rank,
  payer_delta, CAST(net_cur - net_prev AS DOUBLE) / CAST(payer_delta AS DOUBLE) AS contribution
FROM changes
QUALIFY rank <= 15
