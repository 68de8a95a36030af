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
  SELECT category, COUNT(DISTINCT property_id) AS property_count, SUM(net_base) AS net
  FROM rows GROUP BY category HAVING COUNT(DISTINCT property_id) >= 5
),
l AS (SELECT COALESCE(m.department, g.category) AS department, g.property_count, CAST(g.net AS DOUBLE) AS net, g.net AS net_dec
      FROM g LEFT JOIN dep_map m ON g.category = m.category)
SELECT department, property_count::BIGINT AS property_count, CAST(net_dec AS DECIMAL(28, 2)) AS net_revenue,
       100.0 * net / SUM(net) OVER () AS pct_total,
       CASE WHEN department IS DISTINCT FROM 'Not Assigned'
            THEN 100.0 * net / SUM(CASE WHEN department IS DISTINCT FROM 'Not Assigned' THEN net END) OVER () END AS pct_assigned
FROM l
