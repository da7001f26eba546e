WITH kept_months AS (
  SELECT month FROM months WHERE TRUE
), sums AS (
  SELECT month, claim_specialty, coalesce(sum(paid_amount), 0) AS value
  FROM clean WHERE month IN (SELECT month FROM kept_months)
  GROUP BY ALL
), ranks AS (
  SELECT claim_specialty, row_number() OVER (ORDER BY sum(value) DESC, claim_specialty) AS rank
  FROM sums GROUP BY claim_specialty
), labelled AS (
  SELECT s.month,
    CASE WHEN r.rank > 10 THEN 'Other' ELSE s.claim_specialty END AS claim_specialty,
    r.rank > 10 AS is_other,
    CASE WHEN r.rank > 10 THEN 10 + 1 ELSE r.rank END AS rank,
    s.value
  FROM sums s JOIN ranks r USING (claim_specialty)
), members AS (
  SELECT DISTINCT
    CASE WHEN rank > 10 THEN 'Other' ELSE claim_specialty END AS claim_specialty,
    rank > 10 AS is_other,
    CASE WHEN rank > 10 THEN 10 + 1 ELSE rank END AS rank
  FROM ranks
), monthly AS (
  SELECT km.month, m.claim_specialty, m.is_other, m.rank, coalesce(sum(l.value), 0) AS value
  FROM kept_months km CROSS JOIN members m
  LEFT JOIN labelled l
    ON l.month = km.month AND l.claim_specialty = m.claim_specialty AND l.is_other = m.is_other
  GROUP BY ALL
), full_result AS (
  SELECT *,
    CAST(value AS DOUBLE) / nullif(CAST(sum(value) OVER (PARTITION BY month) AS DOUBLE), 0)
      AS share,
    CAST(value AS DOUBLE)
      / nullif(CAST(lag(value) OVER (PARTITION BY claim_specialty, is_other ORDER BY month)
                    AS DOUBLE), 0) - 1 AS mom
  FROM monthly
)
SELECT month, claim_specialty, is_other, rank, mom FROM full_result
