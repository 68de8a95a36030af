WITH region_map(country, region) AS (@REGION_MAP@),
cohort AS (
  SELECT p.property_id, COALESCE(m.region, 'Other') AS region
  FROM properties p LEFT JOIN region_map m ON p.country = m.country
  WHERE p.is_deleted = FALSE AND p.subscription_state = 'Enabled'
    AND CAST(p.created_at AS DATE) < DATE '2024-01-01'
    AND (p.go_live_date IS NULL OR p.go_live_date <= DATE '2024-01-01' - 90)
),
rows AS (SELECT *, year(stay_date)::INT AS year FROM room_days
  WHERE year(stay_date) IN (2024, 2025, 2026) AND month(stay_date) * 100 + day(stay_date) <= 601),
members AS (
  SELECT c.region, FALSE AS is_total, r.year, COUNT(DISTINCT r.property_id) AS property_count,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.revenue_base END) AS rr,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.rooms_occupied END) AS oo,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.rooms_available END) AS vv
  FROM rows r JOIN cohort c ON r.property_id = c.property_id
  GROUP BY c.region, r.year
  HAVING COUNT(DISTINCT r.property_id) >= 5
),
totals AS (
  SELECT CAST(NULL AS VARCHAR) AS region, TRUE AS is_total, r.year, COUNT(DISTINCT r.property_id) AS property_count,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.revenue_base END) AS rr,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.rooms_occupied END) AS oo,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.rooms_available END) AS vv
  FROM rows r JOIN cohort c ON r.property_id = c.property_id
  GROUP BY r.year
),
ra AS (
  SELECT CASE WHEN is_total THEN 'Global' ELSE region END AS member, year,
         CAST(NULLIF(rr, 0) AS DOUBLE) / NULLIF(oo, 0) AS adr,
         CAST(NULLIF(rr, 0) AS DOUBLE) / NULLIF(vv, 0) AS revpar,
         100.0 * CAST(NULLIF(oo, 0) AS DOUBLE) / NULLIF(vv, 0) AS occupancy
  FROM (SELECT * FROM members UNION ALL SELECT * FROM totals)
),
long AS (
  SELECT member, year, 'adr' AS metric, adr AS value FROM ra
  UNION ALL SELECT member, year, 'revpar', revpar FROM ra
  UNION ALL SELECT member, year, 'occupancy', occupancy FROM ra
)
SELECT a.member, a.year, a.metric, a.value,
       CASE WHEN a.metric = 'occupancy' THEN a.value - b.value
            WHEN b.value <> 0 THEN 100.0 * (a.value - b.value) / b.value END AS change
FROM long a LEFT JOIN long b ON a.member = b.member AND a.metric = b.metric AND b.year = a.year - 1
