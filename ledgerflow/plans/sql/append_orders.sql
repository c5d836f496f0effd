-- uses: normalize_orders
FROM securities_orders
UNION ALL
SELECT * EXCLUDE (record_id, source_id), TIMESTAMP '2025-06-30 08:00:00'
FROM normalize_orders ANTI JOIN securities_orders USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id) = 1
