-- uses: normalize_orders
WITH newest AS (
    FROM normalize_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id DESC) = 1
)
SELECT id, s.broker_name, s.isin, s.direction,
    n.status, n.quantity_executed, n.value, n.execution_price, n.execution_date,
    if(
        (s.status, s.quantity_executed, s.value, s.execution_price, s.execution_date)
        IS DISTINCT FROM
        (n.status, n.quantity_executed, n.value, n.execution_price, n.execution_date),
        'updated', 'unchanged'
    ) AS action
FROM securities_orders s JOIN newest n USING (id)
UNION ALL
SELECT id, broker_name, isin, direction,
    status, quantity_executed, value, execution_price, execution_date, action
FROM (
    SELECT *, 'inserted' AS action FROM newest ANTI JOIN securities_orders USING (id)
    UNION ALL BY NAME
    SELECT *, 'unchanged' AS action FROM securities_orders ANTI JOIN newest USING (id)
)
