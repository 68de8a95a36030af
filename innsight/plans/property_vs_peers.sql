WITH region_map(country, region) AS (@REGION_MAP@),
members AS (
    SELECT p.property_id, p.hotel_class, COALESCE(m.region, 'Other') AS region
    FROM properties p LEFT JOIN region_map m ON p.country = m.country
    WHERE p.is_deleted = false AND p.subscription_state = 'Enabled'
      AND CAST(p.created_at AS DATE) < DATE '2024-01-01'
      AND (p.go_live_date IS NULL OR p.go_live_date <= DATE '2024-01-01' - 90)
),
monthly AS (
    SELECT m.property_id, m.region, m.hotel_class, CAST(date_trunc('month', r.stay_date) AS DATE) AS month,
           SUM(r.revenue_base) FILTER (r.rooms_occupied > 0) AS rev,
           SUM(r.rooms_occupied) FILTER (r.rooms_occupied > 0) AS occ,
           SUM(r.rooms_available) FILTER (r.rooms_occupied > 0) AS avail
    FROM room_days r JOIN members m USING (property_id)
    WHERE r.stay_date >= DATE '2024-01-01' AND r.stay_date < DATE '2026-06-01'
    GROUP BY ALL
),
peers AS (
    SELECT a.property_id, a.month, COUNT(b.property_id) AS peer_count,
           SUM(b.rev) AS rev, SUM(b.occ) AS occ, SUM(b.avail) AS avail
    FROM monthly a
    LEFT JOIN monthly b
      ON a.month = b.month AND a.region = b.region AND a.hotel_class = b.hotel_class AND a.property_id <> b.property_id
    GROUP BY ALL
),
own AS (
    SELECT property_id, month,
           NULLIF(rev, 0)::DOUBLE / NULLIF(occ, 0) AS adr, NULLIF(rev, 0)::DOUBLE / NULLIF(avail, 0) AS revpar,
           100.0::DOUBLE * NULLIF(occ, 0) / NULLIF(avail, 0) AS occupancy
    FROM monthly
),
theirs AS (
    SELECT property_id, month, peer_count,
           NULLIF(rev, 0)::DOUBLE / NULLIF(occ, 0) AS adr, NULLIF(rev, 0)::DOUBLE / NULLIF(avail, 0) AS revpar,
           100.0::DOUBLE * NULLIF(occ, 0) / NULLIF(avail, 0) AS occupancy
    FROM peers
)
SELECT o.property_id, o.month, t.peer_count, o.adr, o.revpar, o.occupancy,
       CASE WHEN t.peer_count >= 5 THEN 100 * o.adr / t.adr END AS adr_index,
       CASE WHEN t.peer_count >= 5 THEN 100 * o.revpar / t.revpar END AS revpar_index,
       CASE WHEN t.peer_count >= 5 THEN 100 * o.occupancy / t.occupancy END AS occupancy_index
FROM own o JOIN theirs t USING (property_id, month)
