WITH cohort AS (
  SELECT y.year, p.property_id FROM properties p CROSS JOIN (VALUES (2024), (2025), (2026)) y(year)
  WHERE p.is_deleted = FALSE AND p.subscription_state = 'Enabled'
    AND CAST(p.created_at AS DATE) < make_date(y.year, 1, 1)
    AND (p.go_live_date IS NULL OR p.go_live_date <= make_date(y.year, 1, 1) - 90)
),
r AS (
  SELECT DISTINCT reservation_id, property_id, arrival_at, departure_at, created_at, guests
  FROM reservations WHERE state_code <> 4 AND is_deleted = FALSE AND year(arrival_at) IN (2024, 2025, 2026)
),
rows AS (SELECT r.*, year(r.arrival_at)::INT AS year FROM r JOIN cohort c
         ON r.property_id = c.property_id AND year(r.arrival_at) = c.year)
SELECT year, COUNT(DISTINCT property_id)::BIGINT AS property_count,
       AVG(date_diff('day', CAST(arrival_at AS DATE), CAST(departure_at AS DATE)))::DOUBLE AS avg_los,
       AVG(guests)::DOUBLE AS avg_group_size,
       AVG(date_diff('day', CAST(created_at AS DATE), CAST(arrival_at AS DATE)))::DOUBLE AS avg_lead_time
FROM rows GROUP BY year HAVING COUNT(DISTINCT property_id) >= 5
