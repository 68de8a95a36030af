WITH cohort AS (
  SELECT property_id, floor_area FROM properties
  WHERE is_deleted = FALSE AND subscription_state = 'Enabled'
    AND CAST(created_at AS DATE) < DATE '2024-01-01'
    AND (go_live_date IS NULL OR go_live_date <= DATE '2024-01-01' - 90)
),
u AS (
  SELECT u.* FROM upsell_channels u JOIN cohort c ON u.property_id = c.property_id
  WHERE u.checkin_date >= DATE '2024-01-01' AND u.checkin_date < DATE '2026-06-01'
),
s AS (
  SELECT COUNT(DISTINCT property_id) AS pc,
         COALESCE(AVG(avg_booking_engine)::DOUBLE, 0) AS a1, COALESCE(AVG(avg_kiosk)::DOUBLE, 0) AS a2,
         COALESCE(AVG(avg_guest_portal)::DOUBLE, 0) AS a3, COALESCE(AVG(avg_front_desk)::DOUBLE, 0) AS a4
  FROM u
),
l AS (
  SELECT 'Booking Engine' AS channel, 1 AS sort_order, a1 AS avg_value, pc FROM s
  UNION ALL SELECT 'Kiosk', 2, a2, pc FROM s
  UNION ALL SELECT 'Online Check-in (OCI)', 3, a3, pc FROM s
  UNION ALL SELECT 'Front Desk (PMS)', 4, a4, pc FROM s
)
SELECT channel, sort_order::INT AS sort_order, avg_value FROM l WHERE pc >= 5
