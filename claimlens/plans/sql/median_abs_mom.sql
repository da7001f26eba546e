WITH top AS (
  SELECT payer, CAST(coalesce(sum(paid_amount), 0) AS DECIMAL(28, 2)) AS total,
    row_number() OVER (ORDER BY coalesce(sum(paid_amount), 0) DESC, payer) AS rank
  FROM clean
  WHERE month IN (SELECT month FROM months WHERE month_rank <= 12)
  GROUP BY payer
  QUALIFY rank <= 3
), series AS (
  SELECT payer, month, net,
    CAST(sum(net) OVER f AS DOUBLE) / count(*) OVER f AS net_ma3,
    CAST(net AS DOUBLE) / nullif(CAST(lag(net) OVER w AS DOUBLE), 0) - 1 AS mom,
    count(*) OVER (PARTITION BY payer) AS n_rows
  FROM payer_panel
  WHERE month < (SELECT max(month) FROM months)
  WINDOW w AS (PARTITION BY payer ORDER BY month),
    f AS (PARTITION BY payer ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
), medians AS (
  SELECT p.payer, m.median_abs_mom
  FROM (SELECT DISTINCT payer FROM series) p
  LEFT JOIN (
    SELECT payer, median(abs(mom)) AS median_abs_mom
    FROM (
      SELECT payer, mom, row_number() OVER (PARTITION BY payer ORDER BY month DESC) AS rn
      FROM series WHERE mom IS NOT NULL
    )
    WHERE rn <= 12
    GROUP BY payer
  ) m USING (payer)
), labels AS (
  SELECT payer, median_abs_mom,
    CASE WHEN median_abs_mom < 0.10 THEN 'Stable' ELSE 'Volatile' END AS label
  FROM medians
)
SELECT payer, median_abs_mom FROM medians
