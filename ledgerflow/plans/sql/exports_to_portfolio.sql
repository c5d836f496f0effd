-- uses: portfolio_valuation append_orders
WITH afterwards AS (
    SELECT isin, security_name,
        sum(if(direction = 'Kauf', quantity_executed, -quantity_executed)) AS total_quantity,
        round((
            (total_quantity * 100000000)::HUGEINT * (sum(execution_price) * 10000)::HUGEINT
            // nullif(count(execution_price), 0) // 1000000000
        )::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(38, 2) AS position_value
    FROM append_orders
    WHERE status IN ('Ausgeführt', 'ausgeführt')
    GROUP BY isin, security_name
    HAVING total_quantity > 0
)
SELECT coalesce(b.isin, a.isin) AS isin,
    coalesce(b.security_name, a.security_name) AS security_name,
    coalesce(b.total_quantity, 0) AS quantity_before,
    coalesce(a.total_quantity, 0) AS quantity_after,
    if(quantity_before = 0, 0, b.position_value) AS value_before,
    if(quantity_after = 0, 0, a.position_value) AS value_after
FROM portfolio_valuation b FULL JOIN afterwards a
    ON a.isin IS NOT DISTINCT FROM b.isin AND a.security_name IS NOT DISTINCT FROM b.security_name
