WITH cohort AS (
  SELECT property_id FROM properties
  WHERE is_deleted = FALSE AND subscription_state = 'Enabled'
    AND CAST(created_at AS DATE) < DATE '2024-01-01'
    AND (go_live_date IS NULL OR go_live_date <= DATE '2024-01-01' - 90)
),
g AS (
  SELECT u.category, SUM(u.upsells)::BIGINT AS upsells, CAST(SUM(u.gross_base) AS DOUBLE) AS v
  FROM upsell_products u JOIN cohort c ON u.property_id = c.property_id
  WHERE u.checkin_date >= DATE '2024-01-01' AND u.checkin_date < DATE '2026-06-01'
    AND u.category IS NOT NULL AND u.category NOT IN ('Payments', 'Taxes', 'NotAssigned')
  GROUP BY u.category
),
top AS (SELECT * FROM g ORDER BY upsells DESC, category ASC LIMIT 10)
SELECT category, upsells, v * 1.0 AS total_value,
       (CASE WHEN upsells = 0 THEN 0.0 ELSE v / upsells END) * 1.0 AS avg_value,
       100.0 * upsells / SUM(upsells) OVER () AS pct
FROM top
