SELECT broker_name, count(execution_date) AS order_count,
    min(execution_date) AS earliest, max(execution_date) AS latest
FROM securities_orders
GROUP BY ALL
HAVING order_count > 0
ORDER BY broker_name
