WITH cohort AS (
  SELECT property_id FROM properties
  WHERE is_deleted = FALSE AND subscription_state = 'Enabled'
    AND CAST(created_at AS DATE) < DATE '2024-01-01'
    AND (go_live_date IS NULL OR go_live_date <= DATE '2024-01-01' - 90)
),
g AS (
  SELECT year(r.stay_date) AS year, COUNT(DISTINCT r.property_id) AS pc,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.revenue_base END) AS rr,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.rooms_occupied END) AS oo,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.rooms_available END) AS vv
  FROM room_days r JOIN cohort c ON r.property_id = c.property_id
  WHERE year(r.stay_date) IN (2025, 2026) AND month(r.stay_date) * 100 + day(r.stay_date) <= 601
  GROUP BY 1
),
m AS (SELECT year, pc, CAST(NULLIF(rr, 0) AS DOUBLE) / NULLIF(oo, 0) AS adr,
         CAST(NULLIF(rr, 0) AS DOUBLE) / NULLIF(vv, 0) AS revpar,
         100.0 * CAST(NULLIF(oo, 0) AS DOUBLE) / NULLIF(vv, 0) AS occupancy FROM g),
p AS (SELECT * FROM m WHERE year = 2025),
c AS (SELECT * FROM m WHERE year = 2026),
one AS (
  SELECT CASE WHEN p.pc IS NULL OR c.pc IS NULL THEN 'no_data' WHEN p.pc < 5 OR c.pc < 5 THEN 'too_few' ELSE 'ok' END AS status,
         p.adr AS ap, c.adr AS ac, p.occupancy AS op, c.occupancy AS oc, p.revpar AS rp, c.revpar AS rc
  FROM (SELECT 1 AS k) base LEFT JOIN p ON TRUE LEFT JOIN c ON TRUE
)
SELECT status, 2025 AS prior_year, 2026 AS current_year,
       CASE WHEN status = 'ok' THEN ap END AS adr_prior, CASE WHEN status = 'ok' THEN ac END AS adr_current,
       CASE WHEN status = 'ok' THEN CASE WHEN ac IS NULL OR ap IS NULL THEN NULL WHEN ap = 0 THEN 0.0 ELSE 100.0 * (ac - ap) / ap END END AS adr_change,
       CASE WHEN status = 'ok' THEN op END AS occupancy_prior, CASE WHEN status = 'ok' THEN oc END AS occupancy_current,
       CASE WHEN status = 'ok' THEN CASE WHEN oc IS NULL OR op IS NULL THEN NULL WHEN op = 0 THEN 0.0 ELSE 100.0 * (oc - op) / op END END AS occupancy_change,
       CASE WHEN status = 'ok' THEN rp END AS revpar_prior, CASE WHEN status = 'ok' THEN rc END AS revpar_current,
       CASE WHEN status = 'ok' THEN CASE WHEN rc IS NULL OR rp IS NULL THEN NULL WHEN rp = 0 THEN 0.0 ELSE 100.0 * (rc - rp) / rp END END AS revpar_change
FROM one
