-- uses: fills
SELECT broker_name, isin, quantity, last_price, price_date,
    round(quantity * last_price, 2) AS market_value
FROM (SELECT broker_name, isin, sum(change) AS quantity FROM fills GROUP BY ALL)
JOIN (
    SELECT isin, execution_price AS last_price, execution_date AS price_date
    FROM fills
    QUALIFY row_number() OVER (PARTITION BY isin ORDER BY execution_date DESC, id DESC) = 1
) USING (isin)
WHERE quantity > 0
