WITH cohort AS (SELECT property_id FROM properties
  WHERE is_deleted = FALSE AND subscription_state = 'Enabled'
    AND CAST(created_at AS DATE) < DATE '2024-01-01'
    AND (go_live_date IS NULL OR go_live_date <= DATE '2024-01-01' - 90)),
rows AS (
  SELECT b.* FROM booking_summary b JOIN cohort c ON b.property_id = c.property_id
  WHERE b.arrival_at >= TIMESTAMP '2024-01-01' AND b.arrival_at < TIMESTAMP '2026-06-01' AND b.state <> 'Canceled'
),
labelled AS (
  SELECT CASE WHEN lead_days = 0 THEN '0 - Same day' WHEN lead_days BETWEEN 1 AND 3 THEN '1-3 days' WHEN lead_days BETWEEN 4 AND 7 THEN '4-7 days' WHEN lead_days BETWEEN 8 AND 14 THEN '8-14 days' WHEN lead_days BETWEEN 15 AND 30 THEN '15-30 days' WHEN lead_days BETWEEN 31 AND 60 THEN '31-60 days' WHEN lead_days BETWEEN 61 AND 90 THEN '61-90 days' ELSE '90+ days' END AS bucket, reservation_count FROM rows WHERE lead_days IS NOT NULL
),
g AS (SELECT bucket, SUM(reservation_count)::BIGINT AS reservations FROM labelled GROUP BY bucket)
SELECT bucket, (CASE bucket WHEN '0 - Same day' THEN 1 WHEN '1-3 days' THEN 2 WHEN '4-7 days' THEN 3 WHEN '8-14 days' THEN 4 WHEN '15-30 days' THEN 5 WHEN '31-60 days' THEN 6 WHEN '61-90 days' THEN 7 ELSE 8 END)::INT AS sort_order, reservations,
       100.0 * reservations / SUM(reservations) OVER () AS pct
FROM g
