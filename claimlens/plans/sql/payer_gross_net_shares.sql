WITH sums AS (
  SELECT month, payer, sum(paid_amount) FILTER (WHERE paid_amount > 0) AS pos, sum(paid_amount) AS net
  FROM clean GROUP BY month, payer
), panel AS (
  SELECT m.month, p.payer, coalesce(s.pos, 0) AS pos, coalesce(s.net, 0) AS net
  FROM months m CROSS JOIN (SELECT DISTINCT payer FROM clean) p
  LEFT JOIN sums s ON s.month = m.month AND s.payer = p.payer
), shares AS (
  SELECT *, CAST(pos AS DOUBLE) / nullif(CAST(sum(pos) OVER w AS DOUBLE), 0) AS share_pos,
    CAST(net AS DOUBLE) / nullif(CAST(sum(net) OVER w AS DOUBLE), 0) AS share_net
  FROM panel WINDOW w AS (PARTITION BY month)
)
SELECT month, payer, pos, net, share_pos, share_net, share_net - share_pos AS gap FROM shares
