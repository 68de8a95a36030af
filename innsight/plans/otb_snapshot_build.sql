WITH snapshots AS (
    SELECT CAST(s AS DATE) AS snapshot_date
    FROM range(DATE '2024-01-01', DATE '2026-06-02', INTERVAL 1 MONTH) AS r(s)
),
bookings AS (
    SELECT DISTINCT reservation_id, property_id, created_at, arrival_at, departure_at, canceled_at, state_code
    FROM reservations
    WHERE is_deleted = false
),
held AS (
    SELECT b.property_id, s.snapshot_date, CAST(n AS DATE) AS stay_date
    FROM bookings b
    JOIN snapshots s
      ON b.created_at < s.snapshot_date AND (b.state_code <> 4 OR b.canceled_at >= s.snapshot_date),
    LATERAL (SELECT unnest(generate_series(b.arrival_at::DATE, b.departure_at::DATE - 1, INTERVAL 1 DAY))) AS g(n)
)
SELECT property_id, snapshot_date, stay_date,
       CAST(stay_date - snapshot_date AS INTEGER) AS days_ahead, COUNT(*) AS rooms_booked
FROM held
WHERE stay_date BETWEEN snapshot_date AND snapshot_date + 274
GROUP BY ALL
