WITH cohort AS (SELECT property_id FROM properties
  WHERE is_deleted = FALSE AND subscription_state = 'Enabled'
    AND CAST(created_at AS DATE) < DATE '2024-01-01'
    AND (go_live_date IS NULL OR go_live_date <= DATE '2024-01-01' - 90)),
rows AS (
  SELECT b.* FROM booking_summary b JOIN cohort c ON b.property_id = c.property_id
  WHERE b.arrival_at >= TIMESTAMP '2024-01-01' AND b.arrival_at < TIMESTAMP '2026-06-01' AND b.state <> 'Canceled'
),
labelled AS (
  SELECT CASE WHEN nights = 1 THEN '1 night' WHEN nights = 2 THEN '2 nights' WHEN nights = 3 THEN '3 nights' WHEN nights BETWEEN 4 AND 7 THEN '4-7 nights' WHEN nights BETWEEN 8 AND 14 THEN '8-14 nights' ELSE '15+ nights' END AS bucket, reservation_count FROM rows WHERE nights IS NOT NULL AND nights > 0
),
g AS (SELECT bucket, SUM(reservation_count)::BIGINT AS reservations FROM labelled GROUP BY bucket)
SELECT bucket, (CASE bucket WHEN '1 night' THEN 1 WHEN '2 nights' THEN 2 WHEN '3 nights' THEN 3 WHEN '4-7 nights' THEN 4 WHEN '8-14 nights' THEN 5 ELSE 6 END)::INT AS sort_order, reservations,
       100.0 * reservations / SUM(reservations) OVER () AS pct
FROM g
