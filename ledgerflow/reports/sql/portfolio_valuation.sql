-- uses: executed_orders
-- The value is worked out in whole numbers, because DuckDB divides decimals as floats.
SELECT security_name, isin, sum(change) AS total_quantity, avg(execution_price) AS avg_price,
    round((
        (sum(change) * 100000000)::HUGEINT * (sum(execution_price) * 10000)::HUGEINT
        // nullif(count(execution_price), 0) // 1000000000
    )::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(38, 2) AS position_value
FROM executed_orders
GROUP BY security_name, isin
HAVING sum(change) > 0
ORDER BY position_value DESC, isin NULLS FIRST, security_name NULLS FIRST
