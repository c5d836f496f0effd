-- uses: append_bank_transactions append_orders append_crypto_trades upsert_wallets
SELECT 'bank' AS section, bank_name AS name, count(*) AS row_count,
    min(booking_date) AS earliest, max(booking_date) AS latest, sum(amount) AS balance
FROM append_bank_transactions
GROUP BY ALL
UNION ALL
SELECT 'broker', broker_name, count(*), min(execution_date), max(execution_date), NULL
FROM append_orders
WHERE execution_date IS NOT NULL
GROUP BY ALL
UNION ALL SELECT 'crypto', 'wallets', count(*), NULL, NULL, NULL FROM upsert_wallets
UNION ALL SELECT 'crypto', 'trades', count(*), NULL, NULL, NULL FROM append_crypto_trades
