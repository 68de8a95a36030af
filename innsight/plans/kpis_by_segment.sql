WITH region_map(country, region) AS (@REGION_MAP@),
cohort AS (
  SELECT p.property_id, p.segment, COALESCE(m.region, 'Other') AS region
  FROM properties p LEFT JOIN region_map m ON p.country = m.country
  WHERE p.is_deleted = FALSE AND p.subscription_state = 'Enabled'
    AND CAST(p.created_at AS DATE) < DATE '2024-01-01'
    AND (p.go_live_date IS NULL OR p.go_live_date <= DATE '2024-01-01' - 90)
),
segs AS (SELECT DISTINCT segment FROM properties WHERE is_deleted = FALSE AND segment IS NOT NULL AND segment <> ''),
live AS (
  SELECT DISTINCT r.reservation_id, r.property_id, c.segment
  FROM reservations r JOIN cohort c ON r.property_id = c.property_id
  WHERE r.arrival_at >= TIMESTAMP '2024-01-01' AND r.arrival_at < TIMESTAMP '2026-06-01'
    AND r.state_code <> 4 AND r.is_deleted = FALSE
),
lc AS (SELECT segment, COUNT(*) AS n, COUNT(DISTINCT property_id) AS e FROM live GROUP BY segment),
rooms AS (
  SELECT c.segment, SUM(CASE WHEN d.rooms_occupied > 0 THEN d.revenue_base END) AS r,
         SUM(CASE WHEN d.rooms_occupied > 0 THEN d.rooms_occupied END) AS o,
         SUM(CASE WHEN d.rooms_occupied > 0 THEN d.rooms_available END) AS v
  FROM room_days d JOIN cohort c ON d.property_id = c.property_id
  WHERE d.stay_date >= DATE '2024-01-01' AND d.stay_date < DATE '2026-06-01'
  GROUP BY c.segment
)
SELECT s.segment, COALESCE(lc.n, 0)::BIGINT AS reservations, COALESCE(lc.e, 0)::BIGINT AS enterprises,
       COALESCE(CAST(NULLIF(r, 0) AS DOUBLE) / NULLIF(o, 0), 0) AS adr,
       COALESCE(CAST(NULLIF(r, 0) AS DOUBLE) / NULLIF(v, 0), 0) AS revpar,
       COALESCE(100.0 * CAST(NULLIF(o, 0) AS DOUBLE) / NULLIF(v, 0), 0) AS occupancy
FROM segs s LEFT JOIN lc ON s.segment = lc.segment LEFT JOIN rooms ON s.segment = rooms.segment
