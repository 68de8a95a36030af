WITH region_map(country, region) AS (@REGION_MAP@),
cohort AS (
  SELECT p.property_id, p.segment, COALESCE(m.region, 'Other') AS region
  FROM properties p LEFT JOIN region_map m ON p.country = m.country
  WHERE p.is_deleted = FALSE AND p.subscription_state = 'Enabled'
    AND CAST(p.created_at AS DATE) < DATE '2024-01-01'
    AND (p.go_live_date IS NULL OR p.go_live_date <= DATE '2024-01-01' - 90)
),
rows AS (
  SELECT c.region, b.* FROM booking_summary b JOIN cohort c ON b.property_id = c.property_id
  WHERE b.arrival_at >= TIMESTAMP '2024-01-01' AND b.arrival_at < TIMESTAMP '2026-06-01' AND b.state <> 'Canceled'
    AND c.region IN ('North America', 'South America', 'Europe', 'APAC', 'MEA')
),
long AS (
  SELECT region, 'lead_time' AS metric, reservation_count,
    CASE WHEN lead_days = 0 THEN '0 - Same day' WHEN lead_days BETWEEN 1 AND 3 THEN '1-3 days' WHEN lead_days BETWEEN 4 AND 7 THEN '4-7 days' WHEN lead_days BETWEEN 8 AND 14 THEN '8-14 days' WHEN lead_days BETWEEN 15 AND 30 THEN '15-30 days' WHEN lead_days BETWEEN 31 AND 60 THEN '31-60 days' WHEN lead_days BETWEEN 61 AND 90 THEN '61-90 days' ELSE '90+ days' END AS bucket,
    CASE WHEN lead_days = 0 THEN 1 WHEN lead_days BETWEEN 1 AND 3 THEN 2 WHEN lead_days BETWEEN 4 AND 7 THEN 3 WHEN lead_days BETWEEN 8 AND 14 THEN 4 WHEN lead_days BETWEEN 15 AND 30 THEN 5 WHEN lead_days BETWEEN 31 AND 60 THEN 6 WHEN lead_days BETWEEN 61 AND 90 THEN 7 ELSE 8 END AS sort_order
  FROM rows WHERE lead_days IS NOT NULL
  UNION ALL
  SELECT region, 'stay_length', reservation_count,
    CASE WHEN nights = 1 THEN '1 night' WHEN nights = 2 THEN '2 nights' WHEN nights = 3 THEN '3 nights' WHEN nights BETWEEN 4 AND 7 THEN '4-7 nights' WHEN nights BETWEEN 8 AND 14 THEN '8-14 nights' ELSE '15+ nights' END,
    CASE WHEN nights = 1 THEN 1 WHEN nights = 2 THEN 2 WHEN nights = 3 THEN 3 WHEN nights BETWEEN 4 AND 7 THEN 4 WHEN nights BETWEEN 8 AND 14 THEN 5 ELSE 6 END
  FROM rows WHERE nights IS NOT NULL AND nights > 0
  UNION ALL
  SELECT region, 'group_size', reservation_count,
    CASE WHEN guests = 1 THEN '1 guest' WHEN guests = 2 THEN '2 guests' WHEN guests = 3 THEN '3 guests' WHEN guests BETWEEN 4 AND 6 THEN '4-6 guests' ELSE '7+ guests' END,
    CASE WHEN guests = 1 THEN 1 WHEN guests = 2 THEN 2 WHEN guests = 3 THEN 3 WHEN guests BETWEEN 4 AND 6 THEN 4 ELSE 5 END
  FROM rows WHERE guests IS NOT NULL
),
g AS (SELECT region, metric, bucket, sort_order, SUM(reservation_count)::BIGINT AS reservations FROM long GROUP BY 1, 2, 3, 4)
SELECT region, metric, bucket, sort_order::INT AS sort_order, reservations,
       100.0 * reservations / SUM(reservations) OVER (PARTITION BY region, metric) AS pct
FROM g
