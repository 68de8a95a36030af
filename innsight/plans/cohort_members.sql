WITH region_map(country, region) AS (@REGION_MAP@)
SELECT p.property_id, p.country, COALESCE(m.region, 'Other') AS region, p.segment, p.hotel_class
FROM properties p LEFT JOIN region_map m ON p.country = m.country
WHERE p.is_deleted = FALSE AND p.subscription_state = 'Enabled'
  AND CAST(p.created_at AS DATE) < DATE '2024-01-01'
  AND (p.go_live_date IS NULL OR p.go_live_date <= DATE '2024-01-01' - 90)
