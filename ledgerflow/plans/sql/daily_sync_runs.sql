-- uses: incoming_ids stored_ids
WITH runs AS (
    SELECT run_date, unnest(
        ['bank_transactions', 'securities_orders', 'crypto_trades', 'crypto_wallets']
    ) AS table_name
    FROM unnest([DATE '2025-06-28', DATE '2025-06-29', DATE '2025-06-30']) AS days(run_date)
), seen AS (
    SELECT table_name, id, DATE '0001-01-01' AS seen_on FROM stored_ids
    UNION ALL
    SELECT table_name, id, run_date
    FROM incoming_ids JOIN runs USING (table_name)
    WHERE arrived_at <= run_date + INTERVAL 8 HOUR
        AND (feed_date IS NULL OR feed_date BETWEEN run_date - 90 AND run_date)
), counts AS (
    SELECT run_date, table_name,
        count(DISTINCT id) FILTER (seen_on < run_date) AS rows_before,
        count(id) FILTER (seen_on = run_date) AS loaded,
        count(DISTINCT id) FILTER (seen_on <= run_date) AS rows_after
    FROM runs LEFT JOIN seen USING (table_name)
    GROUP BY ALL
)
SELECT run_date, table_name, rows_before, loaded, rows_after - rows_before AS inserted,
    if(table_name = 'crypto_wallets', 0, loaded - inserted) AS skipped,
    loaded - inserted - skipped AS updated, rows_after
FROM counts
