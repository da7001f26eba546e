SELECT a.rows, 9 AS columns,
  (SELECT count(*) FILTER (WHERE month IS NULL) FROM parsed) AS invalid_months,
  (SELECT coalesce(sum(copies - 1), 0) FROM (SELECT *, count(*) AS copies FROM clean GROUP BY ALL))
    AS duplicate_rows,
  a.pos, a.neg, a.net, CAST(a.neg AS DOUBLE) / nullif(CAST(a.pos AS DOUBLE), 0) AS neg_share,
  a.positive, a.negative, a.zero, a.missing
FROM (
  SELECT count(*) AS rows,
    coalesce(sum(paid_amount) FILTER (WHERE paid_amount > 0), 0) AS pos,
    coalesce(sum(-paid_amount) FILTER (WHERE paid_amount < 0), 0) AS neg,
    coalesce(sum(paid_amount), 0) AS net,
    count(*) FILTER (WHERE paid_amount > 0) AS positive,
    count(*) FILTER (WHERE paid_amount < 0) AS negative,
    count(*) FILTER (WHERE paid_amount = 0) AS zero,
    count(*) FILTER (WHERE paid_amount IS NULL) AS missing
  FROM clean
) a
