WITH codes AS (SELECT DISTINCT currency_code FROM room_days),
open_rates AS (
  SELECT currency_code, MAX(rate) AS rate FROM fx_rates
  WHERE valid_to = DATE '9999-12-31' GROUP BY currency_code
)
SELECT c.currency_code,
       CASE WHEN c.currency_code = 'EUR' THEN 1.0 ELSE COALESCE(CAST(o.rate AS DOUBLE), 1.0) END AS rate,
       (c.currency_code <> 'EUR' AND o.rate IS NULL) AS is_default
FROM codes c LEFT JOIN open_rates o ON c.currency_code = o.currency_code
