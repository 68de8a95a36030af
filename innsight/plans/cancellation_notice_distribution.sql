WITH cohort AS (
  SELECT y.year, p.property_id FROM properties p CROSS JOIN (VALUES (2024), (2025), (2026)) y(year)
  WHERE p.is_deleted = FALSE AND p.subscription_state = 'Enabled'
    AND CAST(p.created_at AS DATE) < make_date(y.year, 1, 1)
    AND (p.go_live_date IS NULL OR p.go_live_date <= make_date(y.year, 1, 1) - 90)
),
r AS (
  SELECT DISTINCT reservation_id, property_id, created_at, arrival_at, canceled_at
  FROM reservations WHERE is_deleted = FALSE AND state_code = 4 AND year(created_at) IN (2024, 2025, 2026)
),
rows AS (
  SELECT r.*, year(r.created_at)::INT AS year,
         date_diff('day', CAST(r.canceled_at AS DATE), CAST(r.arrival_at AS DATE)) AS d
  FROM r JOIN cohort c ON r.property_id = c.property_id AND year(r.created_at) = c.year
),
b AS (
  SELECT year, property_id,
         CASE WHEN canceled_at IS NULL THEN 'Unknown' WHEN d < 0 THEN 'After arrival' WHEN d = 0 THEN 'Same day'
              WHEN d BETWEEN 1 AND 7 THEN '1-7 days' WHEN d BETWEEN 8 AND 30 THEN '8-30 days'
              WHEN d BETWEEN 31 AND 90 THEN '31-90 days' ELSE '90+ days' END AS notice
  FROM rows
),
years AS (SELECT year FROM b GROUP BY year HAVING COUNT(DISTINCT property_id) >= 5),
g AS (SELECT b.year, notice, COUNT(*)::BIGINT AS cancellations FROM b JOIN years ON b.year = years.year GROUP BY 1, 2)
SELECT year, notice,
       (CASE notice WHEN 'Same day' THEN 1 WHEN '1-7 days' THEN 2 WHEN '8-30 days' THEN 3 WHEN '31-90 days' THEN 4
                    WHEN '90+ days' THEN 5 WHEN 'After arrival' THEN 6 ELSE 7 END)::INT AS sort_order,
       cancellations, 100.0 * cancellations / SUM(cancellations) OVER (PARTITION BY year) AS pct
FROM g
