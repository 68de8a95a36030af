WITH cohort AS (
  SELECT property_id FROM properties
  WHERE is_deleted = FALSE AND subscription_state = 'Enabled'
    AND CAST(created_at AS DATE) < DATE '2024-01-01'
    AND (go_live_date IS NULL OR go_live_date <= DATE '2024-01-01' - 90)
),
oci AS (
  SELECT COUNT(DISTINCT r.reservation_id) AS n FROM reservations r JOIN cohort c ON r.property_id = c.property_id
  WHERE r.online_checkin_finished_at >= TIMESTAMP '2024-01-01' AND r.online_checkin_finished_at < TIMESTAMP '2026-06-01'
    AND r.is_deleted = FALSE
)
SELECT 'Online Check-in (OCI)' AS checkin_method, n::BIGINT AS reservations FROM oci
