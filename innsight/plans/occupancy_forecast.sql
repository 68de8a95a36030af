WITH region_map(country, region) AS (@REGION_MAP@),
anchors AS (
    SELECT MAX(snapshot_date) AS s, CAST(MAX(snapshot_date) - INTERVAL 12 MONTH AS DATE) AS l FROM otb_snapshots
),
members AS (
    SELECT p.property_id, COALESCE(m.region, 'Other') AS region
    FROM properties p LEFT JOIN region_map m ON p.country = m.country
    WHERE p.is_deleted = false AND p.subscription_state = 'Enabled'
      AND CAST(p.created_at AS DATE) < DATE '2024-01-01'
      AND (p.go_live_date IS NULL OR p.go_live_date <= DATE '2024-01-01' - 90)
),
nights AS (
    SELECT m.region, a.s + CAST(d.stay_date - a.l AS INTEGER) AS stay_date,
           COALESCE(o.rooms_occupied, 0) AS otb, COALESCE(b.rooms_occupied, 0) AS otb_last,
           d.rooms_occupied AS final, d.rooms_available AS capacity
    FROM anchors a
    JOIN room_days d ON d.stay_date BETWEEN a.l AND a.l + 274 AND d.rooms_occupied > 0
    JOIN members m ON m.property_id = d.property_id
    LEFT JOIN otb_snapshots o
      ON o.property_id = d.property_id AND o.snapshot_date = a.s
     AND o.stay_date = a.s + CAST(d.stay_date - a.l AS INTEGER)
    LEFT JOIN otb_snapshots b
      ON b.property_id = d.property_id AND b.snapshot_date = a.l AND b.stay_date = d.stay_date
    WHERE EXISTS (SELECT 1 FROM otb_snapshots x WHERE x.snapshot_date = a.l)
)
SELECT region, stay_date, COUNT(*) AS property_count, SUM(otb)::BIGINT AS otb_rooms,
       SUM(LEAST(GREATEST(otb + final - otb_last, 0), capacity))::BIGINT AS expected_rooms,
       SUM(capacity)::BIGINT AS capacity,
       100.0 * SUM(LEAST(GREATEST(otb + final - otb_last, 0), capacity)) / NULLIF(SUM(capacity), 0) AS expected_occupancy
FROM nights
GROUP BY region, stay_date
HAVING COUNT(*) >= 5
