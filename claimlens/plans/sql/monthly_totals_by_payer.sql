SELECT month, payer,
  coalesce(sum(paid_amount) FILTER (WHERE paid_amount > 0), 0) AS pos,
  coalesce(sum(-paid_amount) FILTER (WHERE paid_amount < 0), 0) AS neg,
  coalesce(sum(paid_amount), 0) AS net,
  count(*) AS rows
FROM clean
GROUP BY month, payer
