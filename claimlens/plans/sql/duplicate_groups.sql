SELECT claim_id, line_no, month, service_category, claim_specialty, payer, paid_amount,
  received_at, source_file, count(*) AS copies
FROM clean
GROUP BY ALL
HAVING count(*) >= 2
