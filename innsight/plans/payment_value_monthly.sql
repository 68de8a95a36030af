WITH members AS (
    SELECT property_id FROM properties
    WHERE is_deleted = false AND subscription_state = 'Enabled' AND CAST(created_at AS DATE) < DATE '2024-01-01'
      AND (go_live_date IS NULL OR go_live_date <= DATE '2024-01-01' - 90)
),
priced AS (
    SELECT x.created_at::DATE AS day, x.state, x.amount, x.payment_type,
           CASE WHEN x.currency_code = 'EUR' THEN 1
                ELSE (SELECT MAX(f.rate) FROM fx_rates f
                      WHERE f.currency_code = x.currency_code
                        AND x.created_at::DATE BETWEEN f.valid_from AND f.valid_to) END::DOUBLE AS rate
    FROM transactions x JOIN members USING (property_id)
    WHERE x.state IN ('Charged', 'Refunded') AND x.payment_type IS NOT NULL
      AND x.created_at >= DATE '2024-01-01' AND x.created_at < DATE '2026-06-01'
),
valued AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month, state, amount / NULLIF(rate, 0) AS eur,
           CASE WHEN payment_type IN ('Card', 'Digital Wallet', 'Platform Card Payment', 'Platform Alternative Payment')
                    THEN 'Card & Digital Payments'
                WHEN payment_type IN ('WireTransfer', 'CrossSettlement', 'Prepayment') THEN 'Bank Transfer & Settlement'
                WHEN payment_type IN ('Invoice', 'Commission') THEN 'Invoice & Corporate Billing'
                WHEN payment_type IN ('Voucher', 'Cheque') THEN 'Voucher & Cheque'
                WHEN payment_type = 'Cash' THEN 'Cash' ELSE 'Other' END AS category
    FROM priced
)
SELECT month, category,
       COUNT(*) FILTER (state = 'Charged') AS charges, COUNT(*) FILTER (state = 'Refunded') AS refunds,
       COALESCE(SUM(eur) FILTER (state = 'Charged'), 0) AS charged_eur,
       COALESCE(SUM(eur) FILTER (state = 'Refunded'), 0) AS refunded_eur,
       COUNT(*) FILTER (eur IS NULL) AS unconverted
FROM valued
GROUP BY month, category
