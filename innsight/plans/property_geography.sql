WITH region_map(country, region) AS (@REGION_MAP@),
state_map(state_code, state_name) AS (@STATE_MAP@),
coded AS (
  SELECT property_id, country,
         CASE WHEN json_valid(address_json)
              THEN json_extract_string(address_json, '$.CountrySubdivisionCode') END AS state_code
  FROM properties
)
SELECT c.property_id, c.country, COALESCE(m.region, 'Other') AS region, c.state_code, s.state_name
FROM coded c LEFT JOIN region_map m ON c.country = m.country
LEFT JOIN state_map s ON c.state_code = s.state_code
