SELECT y.year::INT AS year, p.property_id
FROM properties p CROSS JOIN (VALUES (2024), (2025), (2026)) y(year)
WHERE p.is_deleted = FALSE AND p.subscription_state = 'Enabled'
  AND CAST(p.created_at AS DATE) < make_date(y.year, 1, 1)
  AND (p.go_live_date IS NULL OR p.go_live_date <= make_date(y.year, 1, 1) - 90)
