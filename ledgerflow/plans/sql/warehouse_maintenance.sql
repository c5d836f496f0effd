-- uses: normalize_bank normalize_bank_feed normalize_orders normalize_crypto_trades
-- uses: normalize_wallets rejected_rows rejected_feed_records
WITH runs AS (
    SELECT unnest([DATE '2025-06-28', DATE '2025-06-29', DATE '2025-06-30']) AS run_date
), arrivals AS (
    SELECT 'bank_transactions' AS table_name, id, amount AS money, received_at AS arrived_at,
        NULL::DATE AS feed_date, [0, record_id] AS turn
    FROM normalize_bank JOIN bank_export_records USING (record_id)
    UNION ALL
    SELECT 'bank_transactions', id, amount, fetched_at, booking_date,
        [1, epoch_us(fetched_at), response_id, account_pos, entry_pos]
    FROM normalize_bank_feed
    UNION ALL
    SELECT 'securities_orders', id, value, received_at, NULL, [record_id]
    FROM normalize_orders JOIN broker_export_records USING (record_id)
    UNION ALL
    SELECT 'crypto_trades', id, total_eur, fetched_at, NULL, [epoch_us(fetched_at), page_id, pos]
    FROM normalize_crypto_trades
    UNION ALL
    SELECT 'crypto_wallets', id, balance_eur, fetched_at, NULL, [epoch_us(fetched_at), page_id, pos]
    FROM normalize_wallets
    UNION ALL
    SELECT 'quarantine', concat(kind, record_id), NULL, received_at, NULL, []
    FROM rejected_rows JOIN export_records USING (kind, record_id)
    UNION ALL
    SELECT 'quarantine', concat_ws(' ', kind, document_id, pos, entry_pos), NULL, fetched_at, NULL, []
    FROM rejected_feed_records JOIN (
        SELECT kind, page_id AS document_id, fetched_at FROM exchange_pages
        UNION ALL SELECT 'bank_feed', response_id, fetched_at FROM bank_feed_responses
    ) USING (kind, document_id)
), versions AS (
    SELECT table_name, id, money, run_date AS synced_on, run_date, turn
    FROM arrivals JOIN runs ON arrived_at <= run_date + INTERVAL 8 HOUR
    WHERE feed_date IS NULL OR feed_date BETWEEN run_date - 90 AND run_date
    UNION ALL SELECT 'bank_transactions', id, amount, synced_at::DATE, NULL, [] FROM bank_transactions
    UNION ALL SELECT 'securities_orders', id, value, synced_at::DATE, NULL, [] FROM securities_orders
    UNION ALL SELECT 'crypto_trades', id, total_eur, synced_at::DATE, NULL, [] FROM crypto_trades
    UNION ALL SELECT 'crypto_wallets', id, balance_eur, synced_at::DATE, NULL, [] FROM crypto_wallets
), surviving AS (
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY run_date NULLS FIRST, turn)
        = if(table_name = 'crypto_wallets', count(*) OVER (PARTITION BY table_name, id), 1)
)
SELECT table_name, synced_on, count(*) AS row_count,
    if(table_name = 'quarantine', NULL, coalesce(sum(money), 0)) AS total
FROM surviving
GROUP BY table_name, synced_on
