-- uses: normalize_bank normalize_bank_feed normalize_orders normalize_crypto_trades
-- uses: normalize_wallets
-- The id and arrival of every accepted row, and the booking date of those from a feed.
SELECT 'bank_transactions' AS table_name, id, fetched_at AS arrived_at, booking_date AS feed_date
FROM normalize_bank_feed
UNION ALL
SELECT 'bank_transactions', id, received_at, NULL
FROM normalize_bank JOIN bank_export_records USING (record_id)
UNION ALL
SELECT 'securities_orders', id, received_at, NULL
FROM normalize_orders JOIN broker_export_records USING (record_id)
UNION ALL SELECT 'crypto_trades', id, fetched_at, NULL FROM normalize_crypto_trades
UNION ALL SELECT 'crypto_wallets', id, fetched_at, NULL FROM normalize_wallets
