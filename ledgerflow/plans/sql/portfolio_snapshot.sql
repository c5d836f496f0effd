-- uses: portfolio_valuation
SELECT DATE '2025-06-30' AS snapshot_date, asset_symbol, min(asset_type) AS asset_type,
    sum(quantity) AS quantity, sum(value_eur) AS value_eur
FROM (
    SELECT isin, 'security', total_quantity, position_value FROM portfolio_valuation
    UNION ALL SELECT asset_symbol, 'crypto', balance, balance_eur FROM crypto_wallets
    UNION ALL SELECT 'CASH:' || bank_name, 'cash', NULL, amount FROM bank_transactions
) AS holdings(asset_symbol, asset_type, quantity, value_eur)
WHERE asset_symbol IS NOT NULL
GROUP BY ALL
UNION ALL
FROM portfolio_snapshots WHERE snapshot_date <> '2025-06-30'
