WITH region_map(country, region) AS (@REGION_MAP@),
members AS (
    SELECT p.property_id, COALESCE(m.region, 'Other') AS region
    FROM properties p LEFT JOIN region_map m ON p.country = m.country
    WHERE p.is_deleted = false AND p.subscription_state = 'Enabled' AND p.created_at::DATE < DATE '2024-01-01'
      AND (p.go_live_date IS NULL OR p.go_live_date <= DATE '2024-01-01' - 90)
),
origins AS (
    SELECT s::DATE AS s, (s - INTERVAL 12 MONTH)::DATE AS l FROM range(DATE '2025-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) r(s)
),
nights AS (
    SELECT r.reservation_id, r.property_id, r.created_at, r.canceled_at, r.state_code, g.n::DATE AS night
    FROM (SELECT DISTINCT reservation_id, property_id, created_at, canceled_at, state_code, arrival_at::DATE AS a, departure_at::DATE AS b
          FROM reservations WHERE is_deleted = false) r,
    LATERAL (SELECT unnest(generate_series(r.a, r.b - 1, INTERVAL 1 DAY))) AS g(n)
),
roles AS (
    SELECT o.s, n.property_id, n.night - o.s AS d, (n.created_at < o.s AND (n.state_code <> 4 OR n.canceled_at >= o.s)) AS held,
           n.state_code <> 4 AS kept, true AS now
    FROM origins o JOIN nights n ON n.night BETWEEN o.s AND o.s + 274
    UNION ALL
    SELECT o.s, n.property_id, n.night - o.l, (n.created_at < o.l AND (n.state_code <> 4 OR n.canceled_at >= o.l)), n.state_code <> 4, false
    FROM origins o JOIN nights n ON n.night BETWEEN o.l AND o.l + 274
),
hotel AS (
    SELECT s, property_id, d, COUNT(*) FILTER (now AND held) AS otb, COUNT(*) FILTER (now AND kept) AS actual,
           COUNT(*) FILTER (NOT now AND held) AS last_otb, COUNT(*) FILTER (NOT now AND kept) AS last_final
    FROM roles WHERE s + CAST(d AS INTEGER) < DATE '2026-06-01' GROUP BY ALL
),
regional AS (
    SELECT m.region, h.s, h.d, SUM(actual) AS actual, SUM(GREATEST(otb + last_final - last_otb, 0)) AS forecast, SUM(last_final) AS naive
    FROM hotel h JOIN members m USING (property_id) GROUP BY ALL
),
grid AS (
    SELECT r.region, o.s, d.d FROM (SELECT region FROM members GROUP BY region HAVING COUNT(*) >= 5) r, origins o, range(0, 275) d(d)
    WHERE o.s + CAST(d.d AS INTEGER) < DATE '2026-06-01'
),
full_grid AS (
    SELECT g.region, g.s, g.d, COALESCE(actual, 0) AS actual, COALESCE(forecast, 0) AS forecast, COALESCE(naive, 0) AS naive
    FROM grid g LEFT JOIN regional x ON x.region = g.region AND x.s = g.s AND x.d = g.d
)
SELECT region, s AS origin_date,
       CASE WHEN d = 0 THEN '0 - Same day' WHEN d <= 3 THEN '1-3 days' WHEN d <= 7 THEN '4-7 days' WHEN d <= 14 THEN '8-14 days'
            WHEN d <= 30 THEN '15-30 days' WHEN d <= 60 THEN '31-60 days' WHEN d <= 90 THEN '61-90 days' ELSE '90+ days' END AS horizon,
       COUNT(*) AS nights, SUM(actual)::BIGINT AS actual_rooms, SUM(forecast)::BIGINT AS forecast_rooms, SUM(naive)::BIGINT AS naive_rooms,
       100.0::DOUBLE * SUM(ABS(forecast - actual)) / NULLIF(SUM(actual), 0) AS forecast_error,
       100.0::DOUBLE * SUM(ABS(naive - actual)) / NULLIF(SUM(actual), 0) AS naive_error
FROM full_grid GROUP BY ALL
