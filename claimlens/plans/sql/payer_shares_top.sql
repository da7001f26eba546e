WITH shares AS (
  SELECT month, payer,
    CAST(net AS DOUBLE) / nullif(CAST(sum(net) OVER (PARTITION BY month) AS DOUBLE), 0) AS share
  FROM payer_panel
), ranks AS (
  SELECT payer, row_number() OVER (ORDER BY sum(net) DESC, payer) AS rank
  FROM payer_panel GROUP BY payer
), kept AS (
  SELECT * FROM shares WHERE month < (SELECT max(month) FROM months)
)
SELECT k.month, k.payer, FALSE AS is_other, r.rank, k.share
FROM kept k JOIN ranks r USING (payer)
WHERE r.rank <= 8
UNION ALL
SELECT k.month, 'Other', TRUE, 9, coalesce(sum(k.share), 0)
FROM kept k JOIN ranks r USING (payer)
WHERE r.rank > 8
GROUP BY k.month
