WITH region_map(country, region) AS (@REGION_MAP@),
cohort AS (
  SELECT p.property_id, p.segment, COALESCE(m.region, 'Other') AS region
  FROM properties p LEFT JOIN region_map m ON p.country = m.country
  WHERE p.is_deleted = FALSE AND p.subscription_state = 'Enabled'
    AND CAST(p.created_at AS DATE) < DATE '2024-01-01'
    AND (p.go_live_date IS NULL OR p.go_live_date <= DATE '2024-01-01' - 90)
),
live AS (
  SELECT DISTINCT r.reservation_id, r.arrival_at, r.departure_at, c.region
  FROM reservations r JOIN cohort c ON r.property_id = c.property_id
  WHERE r.arrival_at >= TIMESTAMP '2024-01-01' AND r.arrival_at < TIMESTAMP '2026-06-01'
    AND r.state_code <> 4 AND r.is_deleted = FALSE
    AND c.region IN ('North America', 'South America', 'Europe', 'APAC', 'MEA')
),
long AS (
  SELECT region, 'checkin' AS metric, reservation_id, strftime(arrival_at, '%A') AS day_of_week, isodow(arrival_at) AS sort_order FROM live
  UNION ALL
  SELECT region, 'checkout', reservation_id, strftime(departure_at, '%A'), isodow(departure_at) FROM live
),
g AS (SELECT region, metric, day_of_week, sort_order, COUNT(DISTINCT reservation_id)::BIGINT AS reservations FROM long GROUP BY 1, 2, 3, 4)
SELECT region, metric, day_of_week, sort_order::INT AS sort_order, reservations,
       100.0 * reservations / SUM(reservations) OVER (PARTITION BY region, metric) AS pct
FROM g
