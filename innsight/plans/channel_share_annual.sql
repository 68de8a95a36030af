WITH cohort AS (
  SELECT y.year, p.property_id FROM properties p CROSS JOIN (VALUES (2024), (2025), (2026)) y(year)
  WHERE p.is_deleted = FALSE AND p.subscription_state = 'Enabled'
    AND CAST(p.created_at AS DATE) < make_date(y.year, 1, 1)
    AND (p.go_live_date IS NULL OR p.go_live_date <= make_date(y.year, 1, 1) - 90)
),
r AS (
  SELECT DISTINCT reservation_id, property_id, arrival_at, attributes_key
  FROM reservations WHERE state_code <> 4 AND is_deleted = FALSE AND year(arrival_at) IN (2024, 2025, 2026)
),
rows AS (
  SELECT r.reservation_id, year(r.arrival_at)::INT AS year,
    CASE WHEN a.origin IN ('ChannelManager', 'Connector') THEN 'Third-Party'
         WHEN a.origin IN ('Distributor', 'Navigator') THEN 'Online Direct'
         WHEN a.origin = 'Commander' AND a.sub_origin = 'Website' THEN 'Online Direct'
         WHEN a.origin = 'Commander' THEN 'Offline Direct' END AS channel
  FROM r JOIN cohort c ON r.property_id = c.property_id AND year(r.arrival_at) = c.year
  JOIN reservation_attributes a ON r.attributes_key = a.attributes_key
  WHERE a.origin IS NOT NULL AND a.origin <> 'Import'
),
g AS (SELECT year, channel, COUNT(DISTINCT reservation_id)::BIGINT AS reservations
      FROM rows WHERE channel IS NOT NULL GROUP BY year, channel)
SELECT year, channel, reservations, 100.0 * reservations / SUM(reservations) OVER (PARTITION BY year) AS pct FROM g
