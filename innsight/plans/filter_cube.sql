WITH region_map(country, region) AS (@REGION_MAP@),
rows AS (
    SELECT p.property_id, m.region, p.country, p.segment, p.hotel_class, date_trunc('month', r.stay_date)::DATE AS month,
           r.revenue_base, r.rooms_occupied, r.rooms_available
    FROM room_days r
    JOIN properties p USING (property_id)
    LEFT JOIN region_map m ON p.country = m.country
    WHERE p.is_deleted = false AND p.subscription_state = 'Enabled' AND p.created_at::DATE < DATE '2024-01-01'
      AND (p.go_live_date IS NULL OR p.go_live_date <= DATE '2024-01-01' - 90)
      AND r.stay_date >= DATE '2024-01-01' AND r.stay_date < DATE '2026-06-01'
),
choices AS (
    SELECT *, 'all' AS place_type, NULL AS place FROM rows
    UNION ALL SELECT *, 'region', region FROM rows WHERE region IS NOT NULL
    UNION ALL SELECT *, 'country', country FROM rows WHERE country <> ''
),
sized AS (
    SELECT place_type, place, s.v AS segment, c.v AS hotel_class, m.v AS month, property_id,
           revenue_base, rooms_occupied, rooms_available
    FROM choices,
    LATERAL (SELECT NULL AS v UNION ALL SELECT segment WHERE segment <> '') s,
    LATERAL (SELECT NULL AS v UNION ALL SELECT hotel_class WHERE hotel_class IS NOT NULL) c,
    LATERAL (SELECT NULL::DATE AS v UNION ALL SELECT month) m
)
SELECT place_type, place, segment, hotel_class, month, COUNT(DISTINCT property_id) AS property_count,
       NULLIF(SUM(revenue_base) FILTER (rooms_occupied > 0), 0)::DOUBLE / NULLIF(SUM(rooms_occupied), 0) AS adr,
       NULLIF(SUM(revenue_base) FILTER (rooms_occupied > 0), 0)::DOUBLE
           / NULLIF(SUM(rooms_available) FILTER (rooms_occupied > 0), 0) AS revpar,
       100.0::DOUBLE * NULLIF(SUM(rooms_occupied), 0) / NULLIF(SUM(rooms_available) FILTER (rooms_occupied > 0), 0) AS occupancy
FROM sized
GROUP BY place_type, place, segment, hotel_class, month
HAVING COUNT(DISTINCT property_id) >= 5
