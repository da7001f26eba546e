WITH latest AS (
  SELECT CAST(date_trunc('month', max(received_at)) - INTERVAL 1 MONTH AS DATE) AS l FROM clean
), ages AS (
  SELECT month, date_diff('month', month, l) AS age FROM months, latest WHERE month <= l
), received AS (
  SELECT g.month, g.age, g.a,
    coalesce((SELECT sum(c.paid_amount) FROM clean c
      WHERE c.month = g.month AND date_diff('month', c.month, CAST(c.received_at AS DATE)) <= g.a), 0) AS net
  FROM (SELECT month, age, unnest(range(0, age + 1)) AS a FROM ages) g
), growth AS (
  SELECT r.a, coalesce(CAST(sum(n.net) AS DOUBLE) / nullif(CAST(sum(r.net) AS DOUBLE), 0), 1) AS f
  FROM received r JOIN received n ON n.month = r.month AND n.a = r.a + 1
  GROUP BY r.a
), estimates AS (
  SELECT r.month, r.age, r.net AS net_received,
    coalesce((SELECT product(f) FROM growth g WHERE g.a >= r.age), 1) AS factor
  FROM received r WHERE r.a = r.age
)
SELECT month, age, net_received, factor, CAST(net_received AS DOUBLE) * factor AS net_estimate FROM estimates
