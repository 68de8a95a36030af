WITH cohort AS (SELECT property_id FROM properties
  WHERE is_deleted = FALSE AND subscription_state = 'Enabled'
    AND CAST(created_at AS DATE) < DATE '2024-01-01'
    AND (go_live_date IS NULL OR go_live_date <= DATE '2024-01-01' - 90))
SELECT CASE WHEN card_network IN ('Visa', 'VPay', 'CarteBleue') THEN 'Visa'
            WHEN card_network IN ('MasterCard', 'Maestro', 'Bancontact', 'Bancomat', 'Giro') THEN 'Mastercard'
            WHEN card_network = 'Amex' THEN 'Amex' ELSE 'Other' END AS card_network,
       COUNT(*)::BIGINT AS transactions
FROM transactions t JOIN cohort c ON t.property_id = c.property_id
WHERE t.state = 'Charged' AND t.is_card = TRUE
  AND CAST(t.created_at AS DATE) >= DATE '2024-01-01' AND CAST(t.created_at AS DATE) < DATE '2026-06-01'
GROUP BY 1
