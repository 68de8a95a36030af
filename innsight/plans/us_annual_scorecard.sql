WITH state_map(state_code, state_name) AS (@STATE_MAP@),
sums AS (
    SELECT s.state_name, year(r.stay_date)::INT AS year, COUNT(DISTINCT r.property_id) AS n,
           SUM(r.revenue_local) FILTER (r.rooms_occupied > 0)::DOUBLE AS rev,
           SUM(r.rooms_occupied) FILTER (r.rooms_occupied > 0) AS occ,
           SUM(r.rooms_available) FILTER (r.rooms_occupied > 0) AS avail
    FROM room_days r
    JOIN properties p USING (property_id)
    JOIN state_map s
      ON s.state_code = CASE WHEN json_valid(p.address_json)
                             THEN json_extract_string(p.address_json, '$.CountrySubdivisionCode') END
    WHERE p.country = 'United States' AND p.is_deleted = false AND p.subscription_state = 'Enabled'
      AND p.created_at::DATE < DATE '2024-01-01'
      AND (p.go_live_date IS NULL OR p.go_live_date <= DATE '2024-01-01' - 90)
      AND r.currency_code = 'USD' AND year(r.stay_date) IN (2024, 2025, 2026)
      AND month(r.stay_date) * 100 + day(r.stay_date) <= 601
    GROUP BY ALL
),
figures AS (
    SELECT 'state' AS dimension, state_name AS member, year, NULLIF(rev, 0) / NULLIF(occ, 0) AS adr,
           NULLIF(rev, 0) / NULLIF(avail, 0) AS revpar, 100.0::DOUBLE * NULLIF(occ, 0) / NULLIF(avail, 0) AS occupancy
    FROM sums WHERE n >= 5
    UNION ALL SELECT 'state', state_name, year, adr, revpar, occupancy FROM @SQL:state_annual@
    UNION ALL SELECT 'hotel_class', COALESCE(hotel_class, 'US Total'), year, adr, revpar, occupancy FROM @SQL:us_class_annual@
),
long AS (
    SELECT dimension, member, year, unnest(['adr', 'revpar', 'occupancy']) AS metric,
           unnest([adr, revpar, occupancy]) AS value
    FROM figures
)
SELECT a.dimension, a.member, a.year, a.metric, a.value,
       CASE WHEN a.metric = 'occupancy' THEN a.value - b.value
            ELSE 100 * (a.value - b.value) / NULLIF(b.value, 0) END AS change
FROM long a
LEFT JOIN long b ON a.dimension = b.dimension AND a.member = b.member AND a.metric = b.metric AND b.year = a.year - 1
