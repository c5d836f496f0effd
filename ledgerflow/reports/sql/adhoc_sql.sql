-- uses: securities_portfolio
SELECT broker_name, count(*) AS order_count, sum(value) AS total_value
FROM securities_orders SEMI JOIN securities_portfolio USING (isin)
WHERE direction = 'Kauf' AND status = 'Ausgeführt' AND execution_date >= '2025-01-01'
GROUP BY ALL
