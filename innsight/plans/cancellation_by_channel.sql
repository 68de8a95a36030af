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
ch AS (
  SELECT rows.*, CASE WHEN a.origin IN ('ChannelManager', 'Connector') THEN 'Third-Party'
                      WHEN a.origin IN ('Distributor', 'Navigator', 'Commander') THEN 'Direct' END AS channel
  FROM rows JOIN reservation_attributes a ON rows.attributes_key = a.attributes_key
  WHERE a.origin IS NOT NULL AND a.origin <> 'Import'
)
SELECT year, channel, COUNT(DISTINCT property_id)::BIGINT AS property_count, COUNT(*)::BIGINT AS total_bookings,
       COUNT(*) FILTER (WHERE state_code = 4)::BIGINT AS cancellations,
       100.0 * COUNT(*) FILTER (WHERE state_code = 4) / COUNT(*) AS cancel_rate,
       AVG(CASE WHEN state_code = 4 AND canceled_at IS NOT NULL
                THEN date_diff('day', CAST(canceled_at AS DATE), CAST(arrival_at AS DATE)) END)::DOUBLE AS avg_cancel_window
FROM ch WHERE channel IS NOT NULL GROUP BY year, channel HAVING COUNT(DISTINCT property_id) >= 5
