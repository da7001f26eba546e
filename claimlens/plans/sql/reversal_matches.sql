WITH settled AS (
  SELECT claim_id, line_no, month, service_category, claim_specialty, payer, paid_amount, min(received_at) AS received_at
  FROM clean WHERE paid_amount <> 0 GROUP BY ALL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY claim_id, line_no, paid_amount ORDER BY received_at, month, payer) AS n FROM settled
)
SELECT r.claim_id, r.line_no, r.payer, r.month, r.paid_amount, r.received_at,
  CASE WHEN p.claim_id IS NOT NULL THEN 'matched'
       WHEN EXISTS (SELECT 1 FROM settled s WHERE s.claim_id = r.claim_id AND s.line_no = r.line_no AND s.paid_amount > 0) THEN 'other_amount'
       ELSE 'no_payment' END AS status,
  p.month AS payment_month, p.received_at AS payment_received_at,
  date_diff('day', CAST(p.received_at AS DATE), CAST(r.received_at AS DATE)) AS days
FROM placed r
LEFT JOIN placed p ON p.claim_id = r.claim_id AND p.line_no = r.line_no AND p.paid_amount = -r.paid_amount AND p.n = r.n
WHERE r.paid_amount < 0
