WITH cohort AS (SELECT property_id FROM properties
  WHERE is_deleted = FALSE AND subscription_state = 'Enabled'
    AND CAST(created_at AS DATE) < DATE '2024-01-01'
    AND (go_live_date IS NULL OR go_live_date <= DATE '2024-01-01' - 90)),
live AS (
  SELECT DISTINCT r.* FROM reservations r JOIN cohort c ON r.property_id = c.property_id
  WHERE r.arrival_at >= TIMESTAMP '2024-01-01' AND r.arrival_at < TIMESTAMP '2026-06-01'
    AND r.state_code <> 4 AND r.is_deleted = FALSE
),
labelled AS (
  SELECT l.reservation_id,
    CASE WHEN a.origin = 'ChannelManager' THEN 'Third-Party Channels'
         WHEN a.origin IN ('Connector', 'Distributor') THEN 'Online Direct'
         WHEN a.origin = 'Commander' AND a.sub_origin = 'Website' THEN 'Online Direct'
         WHEN a.origin = 'Commander' THEN 'Offline Direct' END AS channel
  FROM live l JOIN reservation_attributes a ON l.attributes_key = a.attributes_key
)
SELECT channel, COUNT(DISTINCT reservation_id)::BIGINT AS reservations
FROM labelled WHERE channel IS NOT NULL GROUP BY channel
