SELECT *, row_number() OVER (
    ORDER BY neg_share_amt DESC NULLS LAST, neg_rows_share DESC NULLS LAST, service_category
  ) AS rank
FROM (
  SELECT service_category, rows_total, rows_zero, rows_neg,
    CAST(rows_zero AS DOUBLE) / rows_total AS zero_rows_share,
    CAST(rows_neg AS DOUBLE) / rows_total AS neg_rows_share,
    pos_amt, neg_amt,
    CAST(neg_amt AS DOUBLE) / nullif(CAST(pos_amt AS DOUBLE), 0) AS neg_share_amt,
    net_amt
  FROM (
    SELECT service_category, count(*) AS rows_total,
      count(*) FILTER (WHERE paid_amount = 0) AS rows_zero,
      count(*) FILTER (WHERE paid_amount < 0) AS rows_neg,
      coalesce(sum(paid_amount) FILTER (WHERE paid_amount > 0), 0) AS pos_amt,
      coalesce(sum(-paid_amount) FILTER (WHERE paid_amount < 0), 0) AS neg_amt,
      coalesce(sum(paid_amount), 0) AS net_amt
    FROM clean
    GROUP BY service_category
  )
)
