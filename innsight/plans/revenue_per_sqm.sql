WITH dep_map(category, department) AS (@DEPARTMENT_MAP@),
cohort AS (
  SELECT property_id, floor_area FROM properties
  WHERE is_deleted = FALSE AND subscription_state = 'Enabled'
    AND CAST(created_at AS DATE) < DATE '2024-01-01'
    AND (go_live_date IS NULL OR go_live_date <= DATE '2024-01-01' - 90)
),
rows AS (
  SELECT r.*, c.floor_area, CAST(date_trunc('month', r.revenue_date) AS DATE) AS month
  FROM revenue_days r JOIN cohort c ON r.property_id = c.property_id
  WHERE r.revenue_date >= DATE '2024-01-01' AND r.revenue_date < DATE '2026-06-01'
    AND r.revenue_type IS NOT NULL AND r.revenue_type NOT IN ('PaymentsRevenue', 'TaxesRevenue')
),
a AS (
  SELECT property_id, category, net_base,
         CASE category WHEN 'Accommodation' THEN floor_area.rooms_m2 WHEN 'FoodAndBeverage' THEN floor_area.dining_m2
                       WHEN 'Events' THEN floor_area.events_m2 WHEN 'Wellness' THEN floor_area.wellness_m2
                       WHEN 'Sport' THEN floor_area.wellness_m2 END AS area
  FROM rows
  WHERE category IN ('Accommodation', 'FoodAndBeverage', 'Events', 'Wellness', 'Sport')
    AND floor_area IS NOT NULL AND floor_area.accuracy_grade >= 3
),
g AS (
  SELECT category, COUNT(DISTINCT property_id) AS property_count, SUM(net_base) AS total, SUM(area) AS area
  FROM a GROUP BY category HAVING COUNT(DISTINCT property_id) >= 5
)
SELECT COALESCE(m.department, g.category) AS department, g.property_count::BIGINT AS property_count,
       CAST(g.total AS DECIMAL(28, 2)) AS total_revenue,
       CAST(g.total AS DOUBLE) / NULLIF(g.area, 0) AS revenue_per_sqm
FROM g LEFT JOIN dep_map m ON g.category = m.category
