WITH cohort AS (SELECT property_id FROM properties
  WHERE is_deleted = FALSE AND subscription_state = 'Enabled'
    AND CAST(created_at AS DATE) < DATE '2024-01-01'
    AND (go_live_date IS NULL OR go_live_date <= DATE '2024-01-01' - 90))
SELECT CASE WHEN payment_type IN ('Card', 'Digital Wallet', 'Platform Card Payment', 'Platform Alternative Payment') THEN 'Card & Digital Payments'
            WHEN payment_type IN ('WireTransfer', 'CrossSettlement', 'Prepayment') THEN 'Bank Transfer & Settlement'
            WHEN payment_type IN ('Invoice', 'Commission') THEN 'Invoice & Corporate Billing'
            WHEN payment_type IN ('Voucher', 'Cheque') THEN 'Voucher & Cheque'
            WHEN payment_type = 'Cash' THEN 'Cash' ELSE 'Other' END AS category,
       COUNT(*)::BIGINT AS transactions
FROM transactions t JOIN cohort c ON t.property_id = c.property_id
WHERE t.state = 'Charged' AND CAST(t.created_at AS DATE) >= DATE '2024-01-01' AND CAST(t.created_at AS DATE) < DATE '2026-06-01'
  AND t.payment_type IS NOT NULL
GROUP BY 1
