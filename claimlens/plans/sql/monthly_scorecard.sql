WITH kept AS (
  SELECT * FROM clean WHERE month < (SELECT max(month) FROM months)
), lines AS (
  SELECT month, 'total' AS dimension, 'All' AS member, paid_amount FROM kept
  UNION ALL SELECT month, 'service_category', service_category, paid_amount FROM kept
  UNION ALL SELECT month, 'payer', payer, paid_amount FROM kept
  UNION ALL SELECT month, 'claim_specialty', claim_specialty, paid_amount FROM kept
), panel AS (
  SELECT m.month, d.dimension, d.member, coalesce(sum(l.paid_amount), 0) AS net
  FROM (SELECT DISTINCT month FROM kept) m
  CROSS JOIN (SELECT DISTINCT dimension, member FROM lines) d
  LEFT JOIN lines l ON l.month = m.month AND l.dimension = d.dimension AND l.member = d.member
  GROUP BY ALL
), previous AS (
  SELECT month, lag(month) OVER (ORDER BY month) AS before FROM (SELECT DISTINCT month FROM kept)
)
SELECT strftime(p.month, '%Y-%m') AS month, p.dimension, p.member,
  CAST(round_even(p.net, 0) AS BIGINT) AS net,
  round_even(CAST(p.net AS DOUBLE) / nullif(CAST(t.net AS DOUBLE), 0) * 100, 1) AS share_pct,
  round_even(CAST(p.net AS DOUBLE) / nullif(CAST(b.net AS DOUBLE), 0) - 1, 3) AS mom,
  round_even(CAST(p.net AS DOUBLE) / nullif(CAST(y.net AS DOUBLE), 0) - 1, 3) AS yoy
FROM panel p
JOIN panel t ON t.month = p.month AND t.dimension = 'total'
JOIN previous v ON v.month = p.month
LEFT JOIN panel b ON b.month = v.before AND b.dimension = p.dimension AND b.member = p.member
LEFT JOIN panel y ON y.month = p.month - INTERVAL 1 YEAR AND y.dimension = p.dimension AND y.member = p.member
