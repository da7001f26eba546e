SELECT pos, neg, net, CAST(neg AS DOUBLE) / nullif(CAST(pos AS DOUBLE), 0) AS neg_share
FROM (
  SELECT coalesce(sum(paid_amount) FILTER (WHERE paid_amount > 0), 0) AS pos,
    coalesce(sum(-paid_amount) FILTER (WHERE paid_amount < 0), 0) AS neg,
    coalesce(sum(paid_amount), 0) AS net
  FROM clean
)
