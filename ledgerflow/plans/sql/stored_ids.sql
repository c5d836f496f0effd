SELECT 'bank_transactions' AS table_name, id FROM bank_transactions
UNION ALL SELECT 'securities_orders', id FROM securities_orders
UNION ALL SELECT 'crypto_trades', id FROM crypto_trades
UNION ALL SELECT 'crypto_wallets', id FROM crypto_wallets
