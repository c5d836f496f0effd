-- uses: incoming_ids stored_ids
WITH seen AS (
    SELECT table_name, id, true AS is_stored FROM stored_ids
    UNION ALL
    SELECT table_name, id, false FROM incoming_ids
    WHERE feed_date IS NULL OR feed_date BETWEEN '2025-04-01' AND '2025-06-30'
), counts AS (
    SELECT table_name, count(id) FILTER (is_stored) AS rows_before,
        count(id) FILTER (NOT is_stored) AS loaded, count(DISTINCT id) AS rows_after
    FROM unnest(['bank_transactions', 'securities_orders', 'crypto_trades', 'crypto_wallets'])
        AS targets(table_name)
    LEFT JOIN seen USING (table_name)
    GROUP BY ALL
)
SELECT table_name, rows_before, loaded, rows_after - rows_before AS inserted,
    if(table_name = 'crypto_wallets', 0, loaded - inserted) AS skipped,
    loaded - inserted - skipped AS updated, rows_after
FROM counts
