SELECT id, execution_date, direction, security_name, quantity_executed, execution_price, value
FROM securities_orders
WHERE status = 'Ausgeführt'
ORDER BY execution_date DESC, id
LIMIT 10
