WITH cohort AS (
  SELECT property_id FROM properties
  WHERE is_deleted = FALSE AND subscription_state = 'Enabled'
    AND CAST(created_at AS DATE) < DATE '2024-01-01'
    AND (go_live_date IS NULL OR go_live_date <= DATE '2024-01-01' - 90)
),
live AS (
  SELECT DISTINCT r.reservation_id, r.property_id
  FROM reservations r JOIN cohort c ON r.property_id = c.property_id
  WHERE r.arrival_at >= TIMESTAMP '2024-01-01' AND r.arrival_at < TIMESTAMP '2026-06-01'
    AND r.state_code <> 4 AND r.is_deleted = FALSE
),
rooms AS (
  SELECT SUM(CASE WHEN rooms_occupied > 0 THEN revenue_base END) AS r,
         SUM(CASE WHEN rooms_occupied > 0 THEN rooms_occupied END) AS o,
         SUM(CASE WHEN rooms_occupied > 0 THEN rooms_available END) AS v
  FROM room_days d JOIN cohort c ON d.property_id = c.property_id
  WHERE d.stay_date >= DATE '2024-01-01' AND d.stay_date < DATE '2026-06-01'
)
SELECT (SELECT COUNT(*) FROM live)::BIGINT AS reservations,
       (SELECT COUNT(DISTINCT property_id) FROM live)::BIGINT AS enterprises,
       COALESCE(CAST(NULLIF(r, 0) AS DOUBLE) / NULLIF(o, 0), 0) AS adr,
       COALESCE(CAST(NULLIF(r, 0) AS DOUBLE) / NULLIF(v, 0), 0) AS revpar,
       COALESCE(100.0 * CAST(NULLIF(o, 0) AS DOUBLE) / NULLIF(v, 0), 0) AS occupancy
FROM rooms
