SELECT claim_id, line_no, month_raw, service_category, claim_specialty, payer, paid_raw,
  received_at, source_file,
  CASE WHEN month IS NULL THEN 'invalid_month' ELSE 'excluded_category' END AS reason
FROM tagged
WHERE month IS NULL OR excluded
