WITH bookings AS (
    SELECT DISTINCT reservation_id, property_id, attributes_key, arrival_at::DATE AS arrival_date,
           created_at::DATE AS created_date, departure_at::DATE AS departure_date, state_code, guests
    FROM reservations WHERE is_deleted = false
)
SELECT b.property_id, b.arrival_date, b.created_date, COALESCE(b.state_code = 4, false) AS is_cancelled,
       a.origin, a.sub_origin, CAST(b.arrival_date - b.created_date AS INTEGER) AS lead_days,
       CAST(b.departure_date - b.arrival_date AS INTEGER) AS nights, b.guests, COUNT(*) AS reservation_count
FROM bookings b LEFT JOIN reservation_attributes a USING (attributes_key)
GROUP BY ALL
