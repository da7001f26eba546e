WITH numbered AS (
  SELECT *, count(*) OVER same AS copies,
    row_number() OVER (same ORDER BY received_at, source_file) AS place
  FROM clean
  WINDOW same AS (PARTITION BY claim_id, line_no, month, service_category, claim_specialty, payer, paid_amount)
), lines AS (SELECT * FROM numbered WHERE place = 1),
paid AS (
  SELECT claim_id, line_no, min(month) AS paid_month FROM clean WHERE paid_amount > 0 GROUP BY claim_id, line_no
)
SELECT l.claim_id, l.line_no,
  CASE WHEN l.paid_amount < 0 AND p.paid_month < l.month THEN p.paid_month ELSE l.month END AS month,
  l.month AS booked_month, l.service_category, l.claim_specialty, l.payer, l.paid_amount,
  l.received_at, l.source_file, l.copies
FROM lines l LEFT JOIN paid p ON p.claim_id = l.claim_id AND p.line_no = l.line_no
