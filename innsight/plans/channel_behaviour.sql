WITH cohort AS (
  SELECT y.year, p.property_id FROM properties p CROSS JOIN (VALUES (2024), (2025), (2026)) y(year)
  WHERE p.is_deleted = FALSE AND p.subscription_state = 'Enabled'
    AND CAST(p.created_at AS DATE) < make_date(y.year, 1, 1)
    AND (p.go_live_date IS NULL OR p.go_live_date <= make_date(y.year, 1, 1) - 90)
),
b AS (
  SELECT b.*, year(b.created_date)::INT AS year,
         CASE WHEN origin IN ('ChannelManager', 'Connector') THEN 'Third-Party'
              WHEN origin IN ('Distributor', 'Navigator', 'Commander') THEN 'Direct' END AS channel
  FROM booking_summary b
  WHERE b.state IS NOT NULL AND b.state <> 'Canceled' AND b.origin IS NOT NULL AND b.origin <> 'Import'
    AND year(b.created_date) IN (2024, 2025, 2026)
),
rows AS (SELECT b.* FROM b JOIN cohort c ON b.property_id = c.property_id AND b.year = c.year WHERE channel IS NOT NULL)
SELECT year, channel, COUNT(DISTINCT property_id)::BIGINT AS property_count,
       SUM(reservation_count)::BIGINT AS total_reservations,
       CAST(SUM(nights * reservation_count) AS DOUBLE) / SUM(reservation_count) AS avg_los,
       CAST(SUM(lead_days * reservation_count) AS DOUBLE) / SUM(reservation_count) AS avg_lead_time,
       CAST(SUM(guests * reservation_count) AS DOUBLE) / SUM(reservation_count) AS avg_group_size
FROM rows GROUP BY year, channel HAVING COUNT(DISTINCT property_id) >= 5
