WITH region_map(country, region) AS (@REGION_MAP@),
cohort AS (
  SELECT p.property_id, COALESCE(m.region, 'Other') AS region
  FROM properties p LEFT JOIN region_map m ON p.country = m.country
  WHERE p.is_deleted = FALSE AND p.subscription_state = 'Enabled'
    AND CAST(p.created_at AS DATE) < DATE '2024-01-01'
    AND (p.go_live_date IS NULL OR p.go_live_date <= DATE '2024-01-01' - 90)
),
rows AS (SELECT *, CAST(date_trunc('month', stay_date) AS DATE) AS month FROM room_days
  WHERE stay_date >= DATE '2024-01-01' AND stay_date < DATE '2026-06-01'),
members AS (
  SELECT c.region, FALSE AS is_total, r.month, COUNT(DISTINCT r.property_id) AS property_count,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.revenue_base END) AS rr,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.rooms_occupied END) AS oo,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.rooms_available END) AS vv
  FROM rows r JOIN cohort c ON r.property_id = c.property_id
  GROUP BY c.region, r.month
  HAVING COUNT(DISTINCT r.property_id) >= 5
),
totals AS (
  SELECT CAST(NULL AS VARCHAR) AS region, TRUE AS is_total, r.month, COUNT(DISTINCT r.property_id) AS property_count,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.revenue_base END) AS rr,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.rooms_occupied END) AS oo,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.rooms_available END) AS vv
  FROM rows r JOIN cohort c ON r.property_id = c.property_id
  GROUP BY r.month
),
bm AS (
  SELECT region, is_total, month, CAST(NULLIF(rr, 0) AS DOUBLE) / NULLIF(vv, 0) AS revpar
  FROM (SELECT * FROM members UNION ALL SELECT * FROM totals)
)
SELECT month,
       MAX(CASE WHEN is_total THEN revpar END) AS global,
       MAX(CASE WHEN NOT is_total AND region = 'North America' THEN revpar END) AS north_america,
       MAX(CASE WHEN NOT is_total AND region = 'South America' THEN revpar END) AS south_america,
       MAX(CASE WHEN NOT is_total AND region = 'Europe' THEN revpar END) AS europe,
       MAX(CASE WHEN NOT is_total AND region = 'APAC' THEN revpar END) AS apac,
       MAX(CASE WHEN NOT is_total AND region = 'MEA' THEN revpar END) AS mea,
       MAX(CASE WHEN NOT is_total AND region = 'Other' THEN revpar END) AS other
FROM bm GROUP BY month
