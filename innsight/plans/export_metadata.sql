WITH active AS (SELECT * FROM properties WHERE is_deleted = FALSE AND subscription_state = 'Enabled'),
countries AS (SELECT DISTINCT country AS v FROM active WHERE country IS NOT NULL AND country <> ''),
segments AS (SELECT DISTINCT segment AS v FROM properties WHERE is_deleted = FALSE AND segment IS NOT NULL AND segment <> ''),
cohort AS (
  SELECT COUNT(DISTINCT property_id) AS n FROM properties
  WHERE is_deleted = FALSE AND subscription_state = 'Enabled'
    AND CAST(created_at AS DATE) < DATE '2024-01-01'
    AND (go_live_date IS NULL OR go_live_date <= DATE '2024-01-01' - 90)
)
SELECT DATE '2026-06-01' AS export_date, DATE '2024-01-01' AS window_start, DATE '2026-06-01' AS window_end,
       'North America, South America, Europe, APAC, MEA' AS regions,
       (SELECT string_agg(v, ', ' ORDER BY v COLLATE "C") FROM countries) AS countries,
       (SELECT string_agg(v, ', ' ORDER BY v COLLATE "C") FROM segments) AS segments,
       (SELECT n FROM cohort)::BIGINT AS property_count
