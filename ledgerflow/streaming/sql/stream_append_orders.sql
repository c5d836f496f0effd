-- uses: append_orders
FROM append_orders
