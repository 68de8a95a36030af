SELECT 'properties' AS table_name, COUNT(*)::BIGINT AS rows_read,
       COUNT(*) FILTER (WHERE property_id IS NULL)::BIGINT AS rows_quarantined, 0::BIGINT AS rows_removed,
       COUNT(*) FILTER (WHERE property_id IS NOT NULL)::BIGINT AS rows_written
FROM properties
UNION ALL
SELECT 'reservations' AS table_name, COUNT(*)::BIGINT AS rows_read,
       COUNT(*) FILTER (WHERE reservation_id IS NULL)::BIGINT AS rows_quarantined,
       (COUNT(*) FILTER (WHERE reservation_id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM reservations WHERE reservation_id IS NOT NULL)))::BIGINT AS rows_removed,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM reservations WHERE reservation_id IS NOT NULL))::BIGINT AS rows_written
FROM reservations
UNION ALL
SELECT 'reservation_attributes' AS table_name, COUNT(*)::BIGINT AS rows_read,
       COUNT(*) FILTER (WHERE attributes_key IS NULL)::BIGINT AS rows_quarantined, 0::BIGINT AS rows_removed,
       COUNT(*) FILTER (WHERE attributes_key IS NOT NULL)::BIGINT AS rows_written
FROM reservation_attributes
UNION ALL
SELECT 'room_days' AS table_name, COUNT(*)::BIGINT AS rows_read,
       COUNT(*) FILTER (WHERE property_id IS NULL)::BIGINT AS rows_quarantined, 0::BIGINT AS rows_removed,
       COUNT(*) FILTER (WHERE property_id IS NOT NULL)::BIGINT AS rows_written
FROM room_days
UNION ALL
SELECT 'otb_snapshots' AS table_name, COUNT(*)::BIGINT AS rows_read,
       COUNT(*) FILTER (WHERE property_id IS NULL)::BIGINT AS rows_quarantined, 0::BIGINT AS rows_removed,
       COUNT(*) FILTER (WHERE property_id IS NOT NULL)::BIGINT AS rows_written
FROM otb_snapshots
UNION ALL
SELECT 'booking_summary' AS table_name, COUNT(*)::BIGINT AS rows_read,
       COUNT(*) FILTER (WHERE property_id IS NULL)::BIGINT AS rows_quarantined, 0::BIGINT AS rows_removed,
       COUNT(*) FILTER (WHERE property_id IS NOT NULL)::BIGINT AS rows_written
FROM booking_summary
UNION ALL
SELECT 'revenue_days' AS table_name, COUNT(*)::BIGINT AS rows_read,
       COUNT(*) FILTER (WHERE property_id IS NULL)::BIGINT AS rows_quarantined, 0::BIGINT AS rows_removed,
       COUNT(*) FILTER (WHERE property_id IS NOT NULL)::BIGINT AS rows_written
FROM revenue_days
UNION ALL
SELECT 'upsell_channels' AS table_name, COUNT(*)::BIGINT AS rows_read,
       COUNT(*) FILTER (WHERE property_id IS NULL)::BIGINT AS rows_quarantined, 0::BIGINT AS rows_removed,
       COUNT(*) FILTER (WHERE property_id IS NOT NULL)::BIGINT AS rows_written
FROM upsell_channels
UNION ALL
SELECT 'upsell_products' AS table_name, COUNT(*)::BIGINT AS rows_read,
       COUNT(*) FILTER (WHERE property_id IS NULL)::BIGINT AS rows_quarantined, 0::BIGINT AS rows_removed,
       COUNT(*) FILTER (WHERE property_id IS NOT NULL)::BIGINT AS rows_written
FROM upsell_products
UNION ALL
SELECT 'checkin_days' AS table_name, COUNT(*)::BIGINT AS rows_read,
       COUNT(*) FILTER (WHERE property_id IS NULL)::BIGINT AS rows_quarantined, 0::BIGINT AS rows_removed,
       COUNT(*) FILTER (WHERE property_id IS NOT NULL)::BIGINT AS rows_written
FROM checkin_days
UNION ALL
SELECT 'transactions' AS table_name, COUNT(*)::BIGINT AS rows_read,
       COUNT(*) FILTER (WHERE transaction_id IS NULL)::BIGINT AS rows_quarantined, 0::BIGINT AS rows_removed,
       COUNT(*) FILTER (WHERE transaction_id IS NOT NULL)::BIGINT AS rows_written
FROM transactions
UNION ALL
SELECT 'fx_rates' AS table_name, COUNT(*)::BIGINT AS rows_read,
       COUNT(*) FILTER (WHERE currency_code IS NULL)::BIGINT AS rows_quarantined, 0::BIGINT AS rows_removed,
       COUNT(*) FILTER (WHERE currency_code IS NOT NULL)::BIGINT AS rows_written
FROM fx_rates
