-- uses: checked_order_records
SELECT record_id, source_id, id, broker_name, security_name, isin, wkn, direction, quantity,
    quantity_executed, order_type, status, value, execution_price, execution_date, created_date,
    currency
FROM checked_order_records
WHERE reason IS NULL
