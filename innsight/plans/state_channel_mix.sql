WITH state_map(state_code, state_name) AS (@STATE_MAP@),
cohort AS (
  SELECT p.property_id, s.state_name
  FROM properties p
  JOIN state_map s ON s.state_code =
    CASE WHEN json_valid(p.address_json) THEN json_extract_string(p.address_json, '$.CountrySubdivisionCode') END
  WHERE p.is_deleted = FALSE AND p.subscription_state = 'Enabled'
    AND CAST(p.created_at AS DATE) < DATE '2024-01-01'
    AND (p.go_live_date IS NULL OR p.go_live_date <= DATE '2024-01-01' - 90)
    AND p.country = 'United States'
),
live AS (
  SELECT DISTINCT r.reservation_id, r.property_id, c.state_name, r.attributes_key
  FROM reservations r JOIN cohort c ON r.property_id = c.property_id
  WHERE r.arrival_at >= TIMESTAMP '2024-01-01' AND r.arrival_at < TIMESTAMP '2026-06-01'
    AND r.state_code <> 4 AND r.is_deleted = FALSE
),
labelled AS (
  SELECT l.reservation_id, l.property_id, l.state_name,
    CASE WHEN a.origin IN ('ChannelManager', 'Connector') THEN 'Third-Party Channels'
         WHEN a.origin IN ('Distributor', 'Navigator') THEN 'Online Direct'
         WHEN a.origin = 'Commander' AND a.sub_origin = 'Website' THEN 'Online Direct'
         WHEN a.origin = 'Commander' THEN 'Offline Direct' END AS channel
  FROM live l JOIN reservation_attributes a ON l.attributes_key = a.attributes_key
),
classified AS (SELECT * FROM labelled WHERE channel IS NOT NULL),
states AS (SELECT state_name FROM classified GROUP BY state_name HAVING COUNT(DISTINCT property_id) >= 5),
g AS (
  SELECT c.state_name, c.channel, COUNT(DISTINCT c.reservation_id)::BIGINT AS reservations
  FROM classified c JOIN states s ON c.state_name = s.state_name GROUP BY 1, 2
)
SELECT state_name, channel, reservations, 100.0 * reservations / SUM(reservations) OVER (PARTITION BY state_name) AS pct
FROM g
