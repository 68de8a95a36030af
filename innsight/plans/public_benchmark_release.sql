WITH region_map(country, region) AS (@REGION_MAP@),
members AS (
    SELECT p.property_id, COALESCE(m.region, 'Other') AS region
    FROM properties p LEFT JOIN region_map m ON p.country = m.country
    WHERE p.is_deleted = false AND p.subscription_state = 'Enabled'
      AND CAST(p.created_at AS DATE) < DATE '2025-05-01'
      AND (p.go_live_date IS NULL OR p.go_live_date <= DATE '2025-05-01' - 90)
),
figures AS (
    SELECT CAST(date_trunc('month', r.stay_date) AS DATE) AS month, COALESCE(m.region, 'Global') AS region,
           COUNT(DISTINCT m.property_id) AS property_count,
           SUM(r.revenue_base) FILTER (r.rooms_occupied > 0) AS rev,
           SUM(r.rooms_occupied) FILTER (r.rooms_occupied > 0) AS occ,
           SUM(r.rooms_available) FILTER (r.rooms_occupied > 0) AS avail
    FROM room_days r JOIN members m USING (property_id)
    WHERE r.stay_date >= DATE '2025-05-01' AND r.stay_date < DATE '2026-05-01'
    GROUP BY GROUPING SETS ((date_trunc('month', r.stay_date), m.region), (date_trunc('month', r.stay_date)))
),
hidden AS (
    SELECT month, SUM(property_count) AS n FROM figures WHERE region <> 'Global' AND property_count < 5 GROUP BY month
),
extra AS (
    SELECT f.month, arg_min(f.region, (f.property_count, f.region)) AS region
    FROM figures f JOIN hidden h ON f.month = h.month AND h.n < 5
    WHERE f.region <> 'Global' AND f.property_count >= 5
    GROUP BY f.month
)
SELECT f.month, f.region, f.property_count,
       NULLIF(rev, 0)::DOUBLE / NULLIF(occ, 0) AS adr, NULLIF(rev, 0)::DOUBLE / NULLIF(avail, 0) AS revpar,
       100.0::DOUBLE * NULLIF(occ, 0) / NULLIF(avail, 0) AS occupancy
FROM figures f
WHERE f.property_count >= 5
  AND NOT EXISTS (SELECT 1 FROM extra e WHERE e.month = f.month AND e.region = f.region)
  AND EXISTS (SELECT 1 FROM figures g WHERE g.month = f.month AND g.region = 'Global' AND g.property_count >= 5)
