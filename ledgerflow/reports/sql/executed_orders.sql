SELECT *, if(direction = 'Kauf', quantity_executed, -quantity_executed) AS change
FROM securities_orders
WHERE status IN ('Ausgeführt', 'ausgeführt')
