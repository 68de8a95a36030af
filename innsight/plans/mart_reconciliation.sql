WITH mart AS (
    SELECT property_id, CAST(date_trunc('month', stay_date) AS DATE) AS month,
           SUM(rooms_occupied)::BIGINT AS mart_nights, SUM(revenue_base) AS mart_revenue
    FROM room_days WHERE stay_date >= DATE '2024-01-01' AND stay_date < DATE '2026-06-01' GROUP BY ALL
),
stays AS (
    SELECT DISTINCT reservation_id, property_id, arrival_at::DATE AS a, departure_at::DATE AS b
    FROM reservations WHERE state_code <> 4 AND is_deleted = false
),
nights AS (
    SELECT property_id, unnest(generate_series(a, b - 1, INTERVAL 1 DAY)) AS night FROM stays
),
booked AS (
    SELECT property_id, CAST(date_trunc('month', night) AS DATE) AS month, COUNT(*) AS booked_nights
    FROM nights WHERE night >= DATE '2024-01-01' AND night < DATE '2026-06-01' GROUP BY ALL
),
ledger AS (
    SELECT property_id, CAST(date_trunc('month', revenue_date) AS DATE) AS month, SUM(net_base) AS ledger_revenue
    FROM revenue_days
    WHERE revenue_date >= DATE '2024-01-01' AND revenue_date < DATE '2026-06-01' AND category = 'Accommodation'
      AND revenue_type NOT IN ('PaymentsRevenue', 'TaxesRevenue')
    GROUP BY ALL
)
SELECT property_id, month, mart_nights, booked_nights,
       CASE WHEN mart_nights IS NULL AND booked_nights IS NULL THEN NULL
            ELSE COALESCE(mart_nights, 0) - COALESCE(booked_nights, 0) END AS night_gap,
       mart_revenue, ledger_revenue,
       CASE WHEN mart_revenue IS NULL AND ledger_revenue IS NULL THEN NULL
            ELSE COALESCE(mart_revenue, 0) - COALESCE(ledger_revenue, 0) END AS revenue_gap
FROM mart FULL JOIN booked USING (property_id, month) FULL JOIN ledger USING (property_id, month)
