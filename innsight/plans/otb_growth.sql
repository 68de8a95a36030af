WITH cohort AS (
  SELECT property_id FROM properties
  WHERE is_deleted = FALSE AND subscription_state = 'Enabled'
    AND CAST(created_at AS DATE) < DATE '2024-01-01'
    AND (go_live_date IS NULL OR go_live_date <= DATE '2024-01-01' - 90)
),
snap AS (SELECT MAX(snapshot_date) AS s, CAST(MAX(snapshot_date) - INTERVAL 12 MONTH AS DATE) AS l FROM otb_snapshots),
g AS (
  SELECT (r.snapshot_date = snap.s) AS ty, COUNT(DISTINCT r.property_id) AS pc,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.revenue_base END) AS rr,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.rooms_occupied END) AS oo,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.rooms_available END) AS vv
  FROM otb_snapshots r JOIN cohort c ON r.property_id = c.property_id, snap
  WHERE (r.snapshot_date = snap.s OR r.snapshot_date = snap.l)
    AND date_diff('day', r.snapshot_date, r.stay_date) BETWEEN 0 AND 274
  GROUP BY 1
),
m AS (SELECT ty, pc, CAST(NULLIF(rr, 0) AS DOUBLE) / NULLIF(oo, 0) AS adr,
         CAST(NULLIF(rr, 0) AS DOUBLE) / NULLIF(vv, 0) AS revpar,
         100.0 * CAST(NULLIF(oo, 0) AS DOUBLE) / NULLIF(vv, 0) AS occupancy FROM g),
one AS (
  SELECT CASE WHEN l.pc IS NULL OR t.pc IS NULL THEN 'no_data' WHEN l.pc < 5 OR t.pc < 5 THEN 'too_few' ELSE 'ok' END AS status,
         l.adr AS al, t.adr AS at_, l.occupancy AS ol, t.occupancy AS ot, l.revpar AS rl, t.revpar AS rt
  FROM (SELECT 1 AS k) base LEFT JOIN (SELECT * FROM m WHERE NOT ty) l ON TRUE LEFT JOIN (SELECT * FROM m WHERE ty) t ON TRUE
)
SELECT status, (SELECT s FROM snap) AS snap_date,
       CASE WHEN status = 'ok' THEN al END AS adr_ly, CASE WHEN status = 'ok' THEN at_ END AS adr_ty,
       CASE WHEN status = 'ok' THEN CASE WHEN at_ IS NULL OR al IS NULL THEN NULL WHEN al = 0 THEN 0.0 ELSE 100.0 * (at_ - al) / al END END AS adr_change,
       CASE WHEN status = 'ok' THEN ol END AS occupancy_ly, CASE WHEN status = 'ok' THEN ot END AS occupancy_ty,
       CASE WHEN status = 'ok' THEN CASE WHEN ot IS NULL OR ol IS NULL THEN NULL WHEN ol = 0 THEN 0.0 ELSE 100.0 * (ot - ol) / ol END END AS occupancy_change,
       CASE WHEN status = 'ok' THEN rl END AS revpar_ly, CASE WHEN status = 'ok' THEN rt END AS revpar_ty,
       CASE WHEN status = 'ok' THEN CASE WHEN rt IS NULL OR rl IS NULL THEN NULL WHEN rl = 0 THEN 0.0 ELSE 100.0 * (rt - rl) / rl END END AS revpar_change
FROM one
