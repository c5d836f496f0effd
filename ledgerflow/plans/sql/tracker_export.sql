-- uses: executed_orders manual_trades_csv
SELECT origin, trade_id, trade_date, nullif(type, '') AS type, nullif(asset, '') AS asset,
    nullif(name, '') AS name, shares, price, total, nullif(currency, '') AS currency
FROM (
    SELECT 'broker', id, execution_date, if(direction = 'Kauf', 'BUY', 'SELL'), isin,
        security_name, quantity_executed, execution_price, value, currency
    FROM executed_orders
    UNION ALL
    SELECT 'exchange', id, trade_date,
        CASE type WHEN 'buy' THEN 'BUY' WHEN 'sell' THEN 'SELL' ELSE type END,
        asset_symbol, asset_symbol, shares, price_eur, total_eur, 'EUR'
    FROM crypto_trades
    UNION ALL
    SELECT 'manual', record_id::VARCHAR, * EXCLUDE (record_id) FROM manual_trades_csv
) AS trades(origin, trade_id, trade_date, type, asset, name, shares, price, total, currency)
WHERE trade_date IS NOT NULL
