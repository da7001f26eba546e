SELECT month, coalesce(sum(share * share), 0) AS hhi
FROM (
  SELECT month,
    CAST(net AS DOUBLE) / nullif(CAST(sum(net) OVER (PARTITION BY month) AS DOUBLE), 0) AS share
  FROM payer_panel
)
GROUP BY month
