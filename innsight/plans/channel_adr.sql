WITH cohort AS (
  SELECT property_id FROM properties
  WHERE is_deleted = FALSE AND subscription_state = 'Enabled'
    AND CAST(created_at AS DATE) < DATE '2024-01-01'
    AND (go_live_date IS NULL OR go_live_date <= DATE '2024-01-01' - 90)
),
r AS (
  SELECT DISTINCT reservation_id, property_id, attributes_key,
         CAST(arrival_at AS DATE) AS a, CAST(departure_at AS DATE) AS d
  FROM reservations WHERE state_code <> 4 AND is_deleted = FALSE
),
ch AS (
  SELECT r.*, CASE WHEN x.origin IN ('ChannelManager', 'Connector') THEN 'Third-Party'
                   WHEN x.origin IN ('Distributor', 'Navigator', 'Commander') THEN 'Direct' END AS channel
  FROM r JOIN cohort c ON r.property_id = c.property_id
  JOIN reservation_attributes x ON r.attributes_key = x.attributes_key
  WHERE x.origin IS NOT NULL AND x.origin <> 'Import'
),
n AS (
  SELECT ch.reservation_id, ch.property_id, ch.channel, CAST(g.s AS DATE) AS stay_date
  FROM ch, LATERAL (SELECT unnest(generate_series(ch.a, ch.d - 1, INTERVAL 1 DAY)) AS s) g
  WHERE ch.channel IS NOT NULL AND ch.a < ch.d
),
m AS (
  SELECT n.*, CAST(d.revenue_base AS DOUBLE) / d.rooms_occupied AS night_adr
  FROM n JOIN room_days d ON d.property_id = n.property_id AND d.stay_date = n.stay_date
  WHERE d.rooms_occupied > 0 AND n.stay_date >= DATE '2024-01-01' AND n.stay_date < DATE '2026-06-01'
)
SELECT year(stay_date)::INT AS year, channel, COUNT(DISTINCT property_id)::BIGINT AS property_count,
       COUNT(*)::BIGINT AS room_nights, SUM(night_adr) / COUNT(*) AS adr
FROM m GROUP BY 1, 2 HAVING COUNT(DISTINCT property_id) >= 5
