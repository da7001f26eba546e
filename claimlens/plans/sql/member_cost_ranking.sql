WITH costs AS (
  SELECT upper(c.payer) AS payer, m.member_id, coalesce(sum(c.paid_amount), 0) AS net
  FROM clean c JOIN months USING (month) JOIN claim_members m ON m.claim_id = c.claim_id
  WHERE month_rank <= 12 AND m.member_id IS NOT NULL
  GROUP BY ALL
)
SELECT payer, member_id, net, row_number() OVER ranked AS rank,
  CAST(net AS DOUBLE) / nullif(CAST(sum(net) OVER (PARTITION BY payer) AS DOUBLE), 0) AS share,
  CAST(sum(net) OVER ranked AS DOUBLE) / nullif(CAST(sum(net) OVER (PARTITION BY payer) AS DOUBLE), 0) AS running_share
FROM costs
WINDOW ranked AS (PARTITION BY payer ORDER BY net DESC, member_id)
