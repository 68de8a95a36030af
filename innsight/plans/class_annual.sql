WITH cohort AS (
  SELECT p.property_id, p.hotel_class FROM properties p
  WHERE p.is_deleted = FALSE AND p.subscription_state = 'Enabled'
    AND CAST(p.created_at AS DATE) < DATE '2024-01-01'
    AND (p.go_live_date IS NULL OR p.go_live_date <= DATE '2024-01-01' - 90)
),
rows AS (SELECT *, year(stay_date)::INT AS year FROM room_days
  WHERE year(stay_date) IN (2024, 2025, 2026) AND month(stay_date) * 100 + day(stay_date) <= 601),
members AS (
  SELECT c.hotel_class, FALSE AS is_total, r.year, COUNT(DISTINCT r.property_id) AS property_count,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.revenue_base END) AS rr,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.rooms_occupied END) AS oo,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.rooms_available END) AS vv
  FROM rows r JOIN cohort c ON r.property_id = c.property_id
  WHERE c.hotel_class IS NOT NULL
  GROUP BY c.hotel_class, r.year
  HAVING COUNT(DISTINCT r.property_id) >= 5
),
totals AS (
  SELECT CAST(NULL AS VARCHAR) AS hotel_class, TRUE AS is_total, r.year, COUNT(DISTINCT r.property_id) AS property_count,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.revenue_base END) AS rr,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.rooms_occupied END) AS oo,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.rooms_available END) AS vv
  FROM rows r JOIN cohort c ON r.property_id = c.property_id
  GROUP BY r.year
)
SELECT hotel_class, is_total,
       (CASE WHEN is_total THEN 0 WHEN hotel_class = 'Luxury' THEN 1 WHEN hotel_class = 'Upscale' THEN 2
             WHEN hotel_class = 'Midscale' THEN 3 WHEN hotel_class = 'Economy' THEN 4 ELSE 5 END)::INT AS sort_order,
       year, property_count::BIGINT AS property_count,
       CAST(NULLIF(rr, 0) AS DOUBLE) / NULLIF(oo, 0) AS adr,
       CAST(NULLIF(rr, 0) AS DOUBLE) / NULLIF(vv, 0) AS revpar,
       100.0 * CAST(NULLIF(oo, 0) AS DOUBLE) / NULLIF(vv, 0) AS occupancy
FROM (SELECT * FROM members UNION ALL SELECT * FROM totals)
