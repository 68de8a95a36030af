WITH cohort AS (
  SELECT property_id FROM properties
  WHERE is_deleted = FALSE AND subscription_state = 'Enabled'
    AND CAST(created_at AS DATE) < DATE '2024-01-01'
    AND (go_live_date IS NULL OR go_live_date <= DATE '2024-01-01' - 90)
),
d AS (
  SELECT d.* FROM checkin_days d JOIN cohort c ON d.property_id = c.property_id
  WHERE d.checkin_date >= DATE '2024-01-01' AND d.checkin_date < DATE '2026-06-01'
)
SELECT 'Kiosk' AS checkin_method, COALESCE(SUM(n_kiosk + n_third_party_kiosk), 0)::BIGINT AS reservations FROM d
UNION ALL SELECT 'Front Desk (PMS)', COALESCE(SUM(n_front_desk), 0)::BIGINT FROM d
UNION ALL SELECT 'Digital Key', COALESCE(SUM(n_digital_key_opened), 0)::BIGINT FROM d
