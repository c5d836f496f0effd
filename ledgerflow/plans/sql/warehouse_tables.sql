-- uses: net_worth securities_portfolio
WITH sizes(object_name, row_count) AS (
    SELECT 'bank_transactions', count(*) FROM bank_transactions
    UNION ALL SELECT 'securities_orders', count(*) FROM securities_orders
    UNION ALL SELECT 'crypto_trades', count(*) FROM crypto_trades
    UNION ALL SELECT 'crypto_wallets', count(*) FROM crypto_wallets
    UNION ALL SELECT 'portfolio_snapshots', count(*) FROM portfolio_snapshots
)
SELECT object_name, 'table' AS object_kind,
    string_agg(column_name, ',' ORDER BY column_name) AS column_names, row_count
FROM sizes JOIN information_schema.columns ON table_name = object_name
GROUP BY ALL
UNION ALL
SELECT 'net_worth', 'view', 'snapshot_date,total_value_eur', count(*) FROM net_worth
UNION ALL
SELECT 'securities_portfolio', 'view', 'avg_price,isin,security_name,total_quantity', count(*)
FROM securities_portfolio
