-- uses: normalize_orders
SELECT (row_number() OVER (ORDER BY execution_date DESC, record_id))::INTEGER AS place,
    execution_date, direction, quantity_executed, left(security_name, 20) AS security_name,
    execution_price
FROM normalize_orders
WHERE execution_date IS NOT NULL
QUALIFY place <= 5
