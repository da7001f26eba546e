SELECT specialty_n AS claim_specialty_raw, min(specialty_clean) AS claim_specialty,
  bool_or(aliased) AS aliased, count(*) AS rows
FROM clean_all
GROUP BY specialty_n
