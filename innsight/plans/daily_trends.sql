WITH cohort AS (
  SELECT property_id FROM properties
  WHERE is_deleted = FALSE AND subscription_state = 'Enabled'
    AND CAST(created_at AS DATE) < DATE '2024-01-01'
    AND (go_live_date IS NULL OR go_live_date <= DATE '2024-01-01' - 90)
),
g AS (
  SELECT r.stay_date AS date, COUNT(DISTINCT r.property_id) AS pc,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.revenue_base END) AS rr,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.rooms_occupied END) AS oo,
         SUM(CASE WHEN r.rooms_occupied > 0 THEN r.rooms_available END) AS vv
  FROM room_days r JOIN cohort c ON r.property_id = c.property_id
  WHERE r.stay_date >= DATE '2024-01-01' AND r.stay_date < DATE '2026-06-01'
  GROUP BY 1 HAVING COUNT(DISTINCT r.property_id) >= 5
),
m AS (SELECT date, year(date)::INT AS year, pc, CAST(NULLIF(rr, 0) AS DOUBLE) / NULLIF(oo, 0) AS adr,
         CAST(NULLIF(rr, 0) AS DOUBLE) / NULLIF(vv, 0) AS revpar,
         100.0 * CAST(NULLIF(oo, 0) AS DOUBLE) / NULLIF(vv, 0) AS occupancy FROM g),
daily AS (
  SELECT date, year, pc::BIGINT AS property_count,
         AVG(adr) OVER w AS adr, AVG(revpar) OVER w AS revpar, AVG(occupancy) OVER w AS occupancy,
         dayofyear(date)::INT AS day_of_year, strftime(date, '%b') AS month_label
  FROM m WINDOW w AS (PARTITION BY year ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT * FROM daily
