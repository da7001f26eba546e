SELECT month, payer, net AS value,
  CAST(net AS DOUBLE) / nullif(CAST(sum(net) OVER (PARTITION BY month) AS DOUBLE), 0) AS share
FROM payer_panel
