WITH payments AS (
  SELECT claim_id, upper(payer) AS payer, coalesce(sum(paid_amount), 0) AS net FROM clean GROUP BY ALL
), placed AS (
  SELECT p.*, m.member_id, m.service_date FROM payments p LEFT JOIN claim_members m ON m.claim_id = p.claim_id
), covering AS (
  SELECT DISTINCT p.claim_id, upper(trim(c.payer)) AS payer
  FROM placed p JOIN member_coverage c
    ON c.member_id = p.member_id AND p.service_date BETWEEN c.covered_from AND coalesce(c.covered_to, p.service_date)
), others AS (SELECT claim_id, list_sort(list(payer)) AS covered_by FROM covering GROUP BY claim_id)
SELECT p.claim_id, p.payer, p.member_id, p.service_date, p.net,
  CASE WHEN p.member_id IS NULL THEN 'no_member' WHEN p.service_date IS NULL THEN 'no_date'
       WHEN o.claim_id IS NOT NULL THEN 'other_payer' ELSE 'not_covered' END AS status,
  o.covered_by
FROM placed p LEFT JOIN others o ON o.claim_id = p.claim_id
WHERE NOT EXISTS (SELECT 1 FROM covering c WHERE c.claim_id = p.claim_id AND c.payer = p.payer)
