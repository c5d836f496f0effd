-- uses: normalize_orders
SELECT * EXCLUDE (source_id) FROM normalize_orders WHERE execution_date >= '2025-04-01'
