WITH cohort AS (SELECT property_id FROM properties
  WHERE is_deleted = FALSE AND subscription_state = 'Enabled'
    AND CAST(created_at AS DATE) < DATE '2024-01-01'
    AND (go_live_date IS NULL OR go_live_date <= DATE '2024-01-01' - 90)),
rows AS (
  SELECT b.* FROM booking_summary b JOIN cohort c ON b.property_id = c.property_id
  WHERE b.arrival_at >= TIMESTAMP '2024-01-01' AND b.arrival_at < TIMESTAMP '2026-06-01' AND b.state <> 'Canceled'
),
labelled AS (
  SELECT CASE WHEN guests = 1 THEN '1 guest' WHEN guests = 2 THEN '2 guests' WHEN guests = 3 THEN '3 guests' WHEN guests BETWEEN 4 AND 6 THEN '4-6 guests' ELSE '7+ guests' END AS bucket, reservation_count FROM rows WHERE guests IS NOT NULL
),
g AS (SELECT bucket, SUM(reservation_count)::BIGINT AS reservations FROM labelled GROUP BY bucket)
SELECT bucket, (CASE bucket WHEN '1 guest' THEN 1 WHEN '2 guests' THEN 2 WHEN '3 guests' THEN 3 WHEN '4-6 guests' THEN 4 ELSE 5 END)::INT AS sort_order, reservations,
       100.0 * reservations / SUM(reservations) OVER () AS pct
FROM g
