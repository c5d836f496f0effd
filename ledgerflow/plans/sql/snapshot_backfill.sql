-- uses: executed_orders
WITH month_ends AS (
    SELECT last_day(month) AS snapshot_date
    FROM generate_series(DATE '2023-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS months(month)
), positions AS (
    SELECT snapshot_date, isin, sum(change) AS held, round((
        (held * 100000000)::HUGEINT * (sum(execution_price) * 10000)::HUGEINT
        // nullif(count(execution_price), 0) // 1000000000
    )::DECIMAL(30, 0) * 0.001, 2) AS position_value
    FROM month_ends JOIN executed_orders ON execution_date <= snapshot_date
    WHERE isin IS NOT NULL
    GROUP BY snapshot_date, isin, security_name
    HAVING held > 0
), coins AS (
    SELECT snapshot_date, asset_symbol,
        sum(CASE type WHEN 'buy' THEN shares WHEN 'sell' THEN -shares END) AS held,
        last(price_eur ORDER BY trade_date, id) FILTER (price_eur > 0) AS price
    FROM month_ends JOIN crypto_trades ON trade_date <= snapshot_date
    WHERE asset_symbol IS NOT NULL
    GROUP BY ALL
    HAVING held > 0
)
SELECT snapshot_date, 'security' AS asset_type, isin AS asset_symbol, sum(held) AS quantity,
    sum(position_value) AS value_eur
FROM positions
GROUP BY ALL
UNION ALL
SELECT snapshot_date, 'crypto', asset_symbol, held, round(held * price, 2) FROM coins
UNION ALL
SELECT snapshot_date, 'cash', 'CASH:' || bank_name, NULL, sum(amount)
FROM month_ends JOIN bank_transactions ON booking_date <= snapshot_date
WHERE bank_name IS NOT NULL
GROUP BY ALL
