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
g AS (
  SELECT month, category, SUM(net_base) AS net
  FROM rows GROUP BY month, category HAVING COUNT(DISTINCT property_id) >= 5
),
monthly AS (SELECT g.month, COALESCE(m.department, g.category) AS department, g.net
            FROM g LEFT JOIN dep_map m ON g.category = m.category),
grid AS (SELECT * FROM (SELECT DISTINCT month FROM monthly) CROSS JOIN (SELECT DISTINCT department FROM monthly))
SELECT grid.month, grid.department, CAST(COALESCE(monthly.net, 0) AS DECIMAL(28, 2)) AS net_revenue
FROM grid LEFT JOIN monthly ON grid.month = monthly.month AND grid.department IS NOT DISTINCT FROM monthly.department
