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
         COALESCE(SUM(n_booking_engine), 0) AS s1, COALESCE(SUM(n_kiosk), 0) AS s2,
         COALESCE(SUM(n_guest_portal), 0) AS s3, COALESCE(SUM(n_front_desk), 0) AS s4
  FROM u
),
l AS (
  SELECT 'Booking Engine' AS channel, 1 AS sort_order, s1 AS upsells, s1 + s2 + s3 + s4 AS total, pc FROM s
  UNION ALL SELECT 'Kiosk', 2, s2, s1 + s2 + s3 + s4, pc FROM s
  UNION ALL SELECT 'Online Check-in (OCI)', 3, s3, s1 + s2 + s3 + s4, pc FROM s
  UNION ALL SELECT 'Front Desk (PMS)', 4, s4, s1 + s2 + s3 + s4, pc FROM s
)
SELECT channel, sort_order::INT AS sort_order, upsells::BIGINT AS upsells,
       CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * upsells / total END AS pct
FROM l WHERE pc >= 5
