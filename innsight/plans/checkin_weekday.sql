WITH cohort AS (SELECT property_id FROM properties
  WHERE is_deleted = FALSE AND subscription_state = 'Enabled'
    AND CAST(created_at AS DATE) < DATE '2024-01-01'
    AND (go_live_date IS NULL OR go_live_date <= DATE '2024-01-01' - 90)),
live AS (
  SELECT DISTINCT r.* FROM reservations r JOIN cohort c ON r.property_id = c.property_id
  WHERE r.arrival_at >= TIMESTAMP '2024-01-01' AND r.arrival_at < TIMESTAMP '2026-06-01'
    AND r.state_code <> 4 AND r.is_deleted = FALSE
),
g AS (
  SELECT strftime(arrival_at, '%A') AS day_of_week, isodow(arrival_at)::INT AS sort_order,
         COUNT(DISTINCT reservation_id)::BIGINT AS reservations
  FROM live GROUP BY 1, 2
)
SELECT day_of_week, sort_order, reservations, 100.0 * reservations / SUM(reservations) OVER () AS pct FROM g
