SELECT COUNT(DISTINCT property_id)::BIGINT AS property_count
FROM properties
WHERE is_deleted = FALSE AND subscription_state = 'Enabled'
  AND CAST(created_at AS DATE) < DATE '2024-01-01'
  AND (go_live_date IS NULL OR go_live_date <= DATE '2024-01-01' - 90)
