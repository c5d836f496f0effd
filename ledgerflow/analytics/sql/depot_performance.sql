-- uses: fills
WITH calendar AS (
    SELECT unnest(generate_series(min(execution_date), DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS day
    FROM fills
), quotes AS (
    SELECT isin, execution_date AS day, arg_max(execution_price, id) AS price FROM fills GROUP BY ALL
), positions AS (
    SELECT broker_name, isin, execution_date AS day,
        greatest(sum(sum(change)) OVER (PARTITION BY broker_name, isin ORDER BY execution_date), 0)
            AS quantity
    FROM fills GROUP BY broker_name, isin, execution_date
), valued AS (
    SELECT broker_name, isin, day, quantity, price,
        lag(quantity) OVER holding AS old_quantity, lag(price) OVER holding AS old_price
    FROM (FROM (SELECT DISTINCT broker_name, isin FROM fills), calendar)
    ASOF JOIN positions USING (broker_name, isin, day)
    ASOF JOIN quotes USING (isin, day)
    WINDOW holding AS (PARTITION BY broker_name, isin ORDER BY day)
), days AS (
    SELECT broker_name, day, sum(round(quantity * price, 2)) AS value,
        coalesce(sum(old_quantity * price) / nullif(sum(old_quantity * old_price), 0), 1) AS factor
    FROM valued GROUP BY ALL
), indexed AS (
    SELECT *, product(factor) OVER (PARTITION BY broker_name ORDER BY day) AS level FROM days
)
SELECT broker_name, date_trunc('month', day)::DATE AS month, arg_max(value, day) AS end_value,
    arg_max(level, day) AS growth, min(level / high) AS trough
FROM (SELECT *, max(level) OVER (PARTITION BY broker_name ORDER BY day) AS high FROM indexed)
GROUP BY ALL
