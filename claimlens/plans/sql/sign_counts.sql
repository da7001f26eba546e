SELECT count(*) FILTER (WHERE paid_amount > 0) AS positive,
  count(*) FILTER (WHERE paid_amount < 0) AS negative,
  count(*) FILTER (WHERE paid_amount = 0) AS zero,
  count(*) FILTER (WHERE paid_amount IS NULL) AS missing
FROM clean
