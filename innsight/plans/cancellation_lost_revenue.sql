WITH cohort AS (
  SELECT y.year, p.property_id FROM properties p CROSS JOIN (VALUES (2024), (2025), (2026)) y(year)
  WHERE p.is_deleted = FALSE AND p.subscription_state = 'Enabled'
    AND CAST(p.created_at AS DATE) < make_date(y.year, 1, 1)
    AND (p.go_live_date IS NULL OR p.go_live_date <= make_date(y.year, 1, 1) - 90)
),
r AS (
  SELECT DISTINCT reservation_id, property_id, attributes_key, created_at, arrival_at, departure_at, canceled_at, state_code
  FROM reservations WHERE is_deleted = FALSE AND year(created_at) IN (2024, 2025, 2026)
),
rows AS (SELECT r.*, year(r.created_at)::INT AS year FROM r JOIN cohort c
         ON r.property_id = c.property_id AND year(r.created_at) = c.year),
j AS (
  SELECT rows.*, CASE WHEN state_code = 4 THEN 'Cancelled' WHEN state_code = 3 THEN 'No-show' ELSE 'Other' END AS t,
         CASE WHEN d.rooms_occupied > 0 AND d.revenue_base IS NOT NULL
              THEN CAST(d.revenue_base AS DOUBLE) / d.rooms_occupied END AS night_adr
  FROM rows LEFT JOIN room_days d ON d.property_id = rows.property_id AND d.stay_date = CAST(rows.arrival_at AS DATE)
),
g AS (
  SELECT year, t, COUNT(DISTINCT property_id)::BIGINT AS property_count, COUNT(*)::BIGINT AS bookings,
         AVG(COALESCE(date_diff('day', CAST(canceled_at AS DATE), CAST(arrival_at AS DATE)), 0))::DOUBLE AS notice,
         SUM(date_diff('day', CAST(arrival_at AS DATE), CAST(departure_at AS DATE)))::BIGINT AS nights,
         AVG(night_adr) AS adr
  FROM j GROUP BY year, t
)
SELECT year, t AS cancellation_type, property_count, bookings,
       CASE WHEN t <> 'Other' THEN notice END AS avg_cancel_window,
       CASE WHEN t <> 'Other' THEN nights END AS lost_room_nights,
       CASE WHEN t <> 'Other' THEN adr END AS est_adr,
       CASE WHEN t <> 'Other' THEN nights * adr END AS lost_revenue
FROM g
