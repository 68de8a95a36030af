WITH cohort AS (
  SELECT property_id FROM properties
  WHERE is_deleted = FALSE AND subscription_state = 'Enabled'
    AND CAST(created_at AS DATE) < DATE '2024-01-01'
    AND (go_live_date IS NULL OR go_live_date <= DATE '2024-01-01' - 90)
),
snap AS (SELECT MAX(snapshot_date) AS s, CAST(MAX(snapshot_date) - INTERVAL 12 MONTH AS DATE) AS l FROM otb_snapshots),
g AS (
  SELECT date_diff('day', r.snapshot_date, r.stay_date)::INT AS days_ahead,
         CASE WHEN r.snapshot_date = snap.s THEN 'This Year (OTB)' ELSE 'Last Year (OTB)' END AS year_label, COUNT(DISTINCT r.property_id) AS pc,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.revenue_base END) AS rr,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.rooms_occupied END) AS oo,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.rooms_available END) AS vv
  FROM otb_snapshots r JOIN cohort c ON r.property_id = c.property_id, snap
  WHERE (r.snapshot_date = snap.s OR r.snapshot_date = snap.l)
    AND date_diff('day', r.snapshot_date, r.stay_date) BETWEEN 0 AND 274
  GROUP BY 1, 2 HAVING COUNT(DISTINCT r.property_id) >= 5
),
m AS (SELECT days_ahead, year_label, pc, CAST(NULLIF(rr, 0) AS DOUBLE) / NULLIF(oo, 0) AS adr,
         CAST(NULLIF(rr, 0) AS DOUBLE) / NULLIF(vv, 0) AS revpar,
         100.0 * CAST(NULLIF(oo, 0) AS DOUBLE) / NULLIF(vv, 0) AS occupancy FROM g),
otb AS (
  SELECT days_ahead, year_label, pc::BIGINT AS property_count,
         AVG(adr) OVER w AS adr, AVG(revpar) OVER w AS revpar, AVG(occupancy) OVER w AS occupancy,
         strftime((SELECT s FROM snap) + days_ahead, '%b %d') AS display_date
  FROM m WINDOW w AS (PARTITION BY year_label ORDER BY days_ahead ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT days_ahead,
       MAX(CASE WHEN year_label = 'This Year (OTB)' THEN occupancy END) AS occupancy_this_year,
       MAX(CASE WHEN year_label = 'Last Year (OTB)' THEN occupancy END) AS occupancy_last_year
FROM otb GROUP BY days_ahead
