-- uses: fills fifo_realized_gains
WITH priced AS (
    SELECT *, first_value(execution_price) OVER (
        PARTITION BY isin ORDER BY execution_date DESC, id DESC
    ) AS last_price
    FROM fills
), lots AS (
    SELECT *, least(change, sum(change) OVER holding - coalesce(sold, 0)) AS remaining
    FROM priced LEFT JOIN (
        SELECT broker_name, isin, sum(matched_quantity) AS sold
        FROM fifo_realized_gains
        GROUP BY ALL
    ) USING (broker_name, isin)
    WHERE change > 0
    WINDOW holding AS (PARTITION BY broker_name, isin ORDER BY execution_date, id)
)
SELECT id, broker_name, isin, execution_date, remaining::DECIMAL(18, 8) AS remaining_quantity,
    round(remaining * execution_price, 2) AS cost,
    round(remaining * last_price, 2) AS market_value,
    market_value - cost AS unrealized_gain
FROM lots
WHERE remaining > 0
