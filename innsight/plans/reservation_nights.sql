WITH r AS (
  SELECT DISTINCT reservation_id, property_id, CAST(arrival_at AS DATE) AS a, CAST(departure_at AS DATE) AS d,
         state_code, is_deleted
  FROM reservations
)
SELECT reservation_id, property_id, CAST(n.stay_date AS DATE) AS stay_date, state_code, is_deleted
FROM r, LATERAL (SELECT unnest(generate_series(r.a, r.d - 1, INTERVAL 1 DAY)) AS stay_date) n
WHERE r.a < r.d
