WITH expected AS (
    SELECT p.property_id, CAST(n AS DATE) AS night
    FROM properties p,
    LATERAL (SELECT unnest(generate_series(
        GREATEST(DATE '2024-01-01', p.created_at::DATE, COALESCE(p.go_live_date, DATE '2024-01-01')),
        DATE '2026-05-31', INTERVAL 1 DAY))) AS g(n)
    WHERE p.is_deleted = false AND p.subscription_state = 'Enabled'
),
issues AS (
    SELECT e.property_id, e.night,
           CASE WHEN r.property_id IS NULL THEN 'missing'
                WHEN r.rooms_occupied IS NULL THEN 'unknown'
                WHEN r.rooms_occupied > r.rooms_available THEN 'over capacity'
                WHEN r.rooms_occupied > 0 AND (r.revenue_base IS NULL OR r.revenue_base <= 0) THEN 'no revenue'
                WHEN r.revenue_base > 200000 THEN 'outlier' END AS issue
    FROM expected e LEFT JOIN room_days r ON r.property_id = e.property_id AND r.stay_date = e.night
),
numbered AS (
    SELECT *, night - CAST(ROW_NUMBER() OVER (PARTITION BY property_id, issue ORDER BY night) AS INTEGER) AS run
    FROM issues WHERE issue IS NOT NULL
)
SELECT property_id, issue, MIN(night) AS first_night, MAX(night) AS last_night, COUNT(*) AS nights
FROM numbered GROUP BY property_id, issue, run
