WITH combos AS (
  SELECT payer, month, paid_amount,
    (CASE WHEN trim(service_category) IN ('', 'nan', 'None') THEN 'Unknown'
          ELSE trim(service_category) END)
    || ' ' || chr(183) || ' ' ||
    (CASE WHEN trim(claim_specialty) IN ('', 'nan', 'None') THEN 'Unknown'
          ELSE trim(claim_specialty) END) AS combo
  FROM clean
  WHERE payer IN (
    SELECT payer FROM clean
    WHERE month IN (SELECT month FROM months WHERE month_rank <= 12)
    GROUP BY payer
    QUALIFY row_number() OVER (ORDER BY coalesce(sum(paid_amount), 0) DESC, payer) <= 3
  )
), sums AS (
  SELECT payer, month, combo, coalesce(sum(paid_amount), 0) AS value FROM combos GROUP BY ALL
), payer_months AS (
  SELECT DISTINCT payer, month FROM sums
), kept_months AS (
  SELECT payer, month FROM payer_months
  QUALIFY month < max(month) OVER (PARTITION BY payer)
), ranks AS (
  SELECT c.payer, c.combo,
    row_number() OVER (PARTITION BY c.payer
      ORDER BY coalesce(sum(s.value) FILTER (WHERE k.month IS NOT NULL), 0) DESC, c.combo) AS rank
  FROM (SELECT DISTINCT payer, combo FROM sums) c
  LEFT JOIN sums s ON s.payer = c.payer AND s.combo = c.combo
  LEFT JOIN kept_months k ON k.payer = s.payer AND k.month = s.month
  GROUP BY c.payer, c.combo
), members AS (
  SELECT DISTINCT payer,
    CASE WHEN rank > 15 THEN 'Other' ELSE combo END AS out_combo,
    rank > 15 AS is_other,
    CASE WHEN rank > 15 THEN 15 + 1 ELSE rank END AS out_rank
  FROM ranks
), labelled AS (
  SELECT s.payer, s.month,
    CASE WHEN r.rank > 15 THEN 'Other' ELSE s.combo END AS out_combo,
    r.rank > 15 AS is_other, s.value
  FROM sums s JOIN ranks r USING (payer, combo)
), mix AS (
  SELECT k.payer, k.month, m.out_combo AS combo, m.is_other, m.out_rank AS rank,
    coalesce(sum(l.value), 0) AS value
  FROM kept_months k JOIN members m USING (payer)
  LEFT JOIN labelled l ON l.payer = k.payer AND l.month = k.month
    AND l.out_combo = m.out_combo AND l.is_other = m.is_other
  GROUP BY ALL
), mix_shares AS (
  SELECT *, CAST(value AS DOUBLE)
      / nullif(CAST(sum(value) OVER (PARTITION BY payer, month) AS DOUBLE), 0) AS share
  FROM mix
)
SELECT m.payer, m.combo, m.is_other, p.month_prev, p.month_cur,
  sum(m.value) FILTER (WHERE m.month = p.month_cur)
    - sum(m.value) FILTER (WHERE m.month = p.month_prev) AS delta,
  sum(m.value) FILTER (WHERE m.month = p.month_cur)
    - sum(m.value) FILTER (WHERE m.month = p.month_prev) < 0 AS is_drop
FROM mix_shares m
CROSS JOIN (
  SELECT coalesce(
      max(month) FILTER (WHERE month = DATE '2023-10-01'),
      max(month) FILTER (WHERE month_rank = 3)
    ) AS month_prev,
    max(month) FILTER (WHERE month = DATE '2023-11-01') AS month_cur
  FROM months
) p
GROUP BY m.payer, m.combo, m.is_other, p.month_prev, p.month_cur
HAVING count(*) FILTER (WHERE m.month = p.month_prev) > 0
   AND count(*) FILTER (WHERE m.month = p.month_cur) > 0
