-- uses: executed_orders
FROM executed_orders
WHERE broker_name IS NOT NULL AND isin IS NOT NULL AND execution_date <= '2025-06-30'
    AND quantity_executed > 0 AND execution_price > 0
