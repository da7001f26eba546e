WITH kept_months AS (SELECT month FROM months WHERE month_rank > 1),
nets AS (
  SELECT month, upper(payer) AS payer, coalesce(sum(paid_amount), 0) AS net
  FROM clean JOIN kept_months USING (month) GROUP BY ALL
), visited AS (
  SELECT c.month, upper(c.payer) AS payer, count(DISTINCT (m.member_id, m.service_date)) AS visits
  FROM clean c JOIN claim_members m ON m.claim_id = c.claim_id
  WHERE c.paid_amount > 0 AND m.member_id IS NOT NULL AND m.service_date IS NOT NULL
  GROUP BY ALL
), covered AS (
  SELECT k.month, upper(trim(c.payer)) AS payer, count(DISTINCT c.member_id) AS members
  FROM kept_months k JOIN member_coverage c
    ON c.covered_from <= last_day(k.month) AND coalesce(c.covered_to, k.month) >= k.month
    AND coalesce(c.covered_to >= c.covered_from, TRUE)
  GROUP BY ALL
), joined AS (
  SELECT month, payer, coalesce(members, 0) AS members, coalesce(visits, 0) AS visits, coalesce(net, 0) AS net
  FROM nets FULL JOIN covered USING (month, payer) LEFT JOIN visited USING (month, payer)
)
SELECT *, 1000 * visits / nullif(CAST(members AS DOUBLE), 0) AS visits_per_1000,
  CAST(net AS DOUBLE) / nullif(visits, 0) AS net_per_visit, CAST(net AS DOUBLE) / nullif(members, 0) AS net_per_member
FROM joined
