SELECT service_category, claim_specialty,
  (CASE WHEN trim(service_category) IN ('', 'nan', 'None') THEN 'Unknown'
        ELSE trim(service_category) END)
  || ' ' || chr(183) || ' ' ||
  (CASE WHEN trim(claim_specialty) IN ('', 'nan', 'None') THEN 'Unknown'
        ELSE trim(claim_specialty) END) AS combo,
  count(*) AS rows
FROM clean
GROUP BY service_category, claim_specialty
