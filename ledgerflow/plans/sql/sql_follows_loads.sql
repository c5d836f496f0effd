-- uses: append_bank_transactions append_orders append_crypto_trades upsert_wallets
-- uses: securities_portfolio net_worth
WITH positions AS (
    SELECT isin, sum(if(direction = 'Kauf', quantity_executed, -quantity_executed)) AS held,
        round((
            (held * 100000000)::HUGEINT * (sum(execution_price) * 10000)::HUGEINT
            // nullif(count(execution_price), 0) // 1000000000
        )::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(38, 2) AS position_value
    FROM append_orders WHERE status IN ('Ausgeführt', 'ausgeführt')
    GROUP BY isin, security_name HAVING held > 0
), snapshots AS (
    SELECT DATE '2025-06-30' AS snapshot_date, sum(value_eur) AS value_eur
    FROM (
        SELECT isin, position_value FROM positions
        UNION ALL SELECT asset_symbol, balance_eur FROM upsert_wallets
        UNION ALL SELECT 'CASH:' || bank_name, amount FROM append_bank_transactions
    ) AS holdings(asset_symbol, value_eur)
    WHERE asset_symbol IS NOT NULL GROUP BY asset_symbol
    UNION ALL
    SELECT snapshot_date, value_eur FROM portfolio_snapshots WHERE snapshot_date <> '2025-06-30'
), figures(stages, object_name, figure) AS (
    SELECT 'before', 'bank_transactions', amount::DECIMAL(38, 8) FROM bank_transactions
    UNION ALL SELECT 'before', 'securities_orders', value FROM securities_orders
    UNION ALL SELECT 'before', 'crypto_trades', total_eur FROM crypto_trades
    UNION ALL SELECT 'before', 'crypto_wallets', balance_eur FROM crypto_wallets
    UNION ALL SELECT 'before', 'securities_portfolio', total_quantity FROM securities_portfolio
    UNION ALL SELECT 'before synced', 'portfolio_snapshots', value_eur FROM portfolio_snapshots
    UNION ALL SELECT 'before synced', 'net_worth', total_value_eur::DECIMAL(38, 8) FROM net_worth
    UNION ALL SELECT 'synced snapshot', 'bank_transactions', amount FROM append_bank_transactions
    UNION ALL SELECT 'synced snapshot', 'securities_orders', value FROM append_orders
    UNION ALL SELECT 'synced snapshot', 'crypto_trades', total_eur FROM append_crypto_trades
    UNION ALL SELECT 'synced snapshot', 'crypto_wallets', balance_eur FROM upsert_wallets
    UNION ALL SELECT 'synced snapshot', 'securities_portfolio', held FROM positions
    UNION ALL SELECT 'snapshot', 'portfolio_snapshots', value_eur::DECIMAL(38, 8) FROM snapshots
    UNION ALL
    SELECT 'snapshot', 'net_worth', sum(value_eur)::DECIMAL(38, 8) FROM snapshots GROUP BY snapshot_date
)
SELECT stage, name AS object_name, count(stages) AS row_count, coalesce(sum(figure), 0) AS total
FROM unnest(['before', 'synced', 'snapshot']) AS steps(stage)
CROSS JOIN unnest([
    'bank_transactions', 'securities_orders', 'crypto_trades', 'crypto_wallets',
    'portfolio_snapshots', 'net_worth', 'securities_portfolio'
]) AS objects(name)
LEFT JOIN figures ON object_name = name AND contains(stages, stage)
GROUP BY stage, name
