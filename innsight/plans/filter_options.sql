WITH state_map(state_code, state_name) AS (@STATE_MAP@),
active AS (SELECT * FROM properties WHERE is_deleted = FALSE AND subscription_state = 'Enabled'),
us AS (
  SELECT a.*, s.state_name
  FROM active a
  LEFT JOIN state_map s ON s.state_code =
    CASE WHEN json_valid(a.address_json) THEN json_extract_string(a.address_json, '$.CountrySubdivisionCode') END
  WHERE a.country = 'United States'
),
vals AS (
  SELECT DISTINCT 'country' AS dimension, country AS value FROM active WHERE country IS NOT NULL AND country <> ''
  UNION SELECT DISTINCT 'segment', segment FROM properties WHERE is_deleted = FALSE AND segment IS NOT NULL AND segment <> ''
  UNION SELECT DISTINCT 'state', state_name FROM us WHERE state_name IS NOT NULL
  UNION SELECT DISTINCT 'city', city FROM us WHERE city IS NOT NULL AND city <> ''
)
SELECT 'region' AS dimension, v AS value, i::INT AS sort_order
FROM (VALUES ('North America', 1), ('South America', 2), ('Europe', 3), ('APAC', 4), ('MEA', 5)) r(v, i)
UNION ALL
SELECT dimension, value, (ROW_NUMBER() OVER (PARTITION BY dimension ORDER BY value COLLATE "C"))::INT FROM vals
