WITH props AS (SELECT property_id FROM properties WHERE is_deleted = FALSE AND subscription_state = 'Enabled'),
r AS (
  SELECT DISTINCT r.reservation_id, r.property_id, CAST(r.arrival_at AS DATE) AS stay_date, CAST(r.created_at AS DATE) AS booked_on
  FROM reservations r JOIN props p ON r.property_id = p.property_id
  WHERE r.is_deleted = FALSE AND r.state_code <> 4
    AND CAST(r.created_at AS DATE) >= DATE '2026-06-01' - 30 AND CAST(r.arrival_at AS DATE) >= DATE '2026-06-01'
)
SELECT stay_date, booked_on, date_diff('day', booked_on, stay_date)::INT AS lead_days,
       COUNT(DISTINCT reservation_id)::BIGINT AS new_bookings, COUNT(DISTINCT property_id)::BIGINT AS property_count
FROM r GROUP BY stay_date, booked_on
