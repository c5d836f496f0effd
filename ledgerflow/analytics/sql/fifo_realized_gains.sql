-- uses: fills
-- Walks through each holding's fills one by one, then prices each sale by the lots it overlaps.
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER holding AS step, sum(greatest(change, 0)) OVER holding AS bought
    FROM fills
    WINDOW holding AS (PARTITION BY broker_name, isin ORDER BY execution_date, change < 0, id)
), walk(broker_name, isin, step, used_before, used) AS (
    SELECT DISTINCT broker_name, isin, 0::BIGINT, 0::DECIMAL(38, 8), 0::DECIMAL(38, 8) FROM fills
    UNION ALL
    SELECT n.broker_name, n.isin, n.step, w.used, least(n.bought, w.used - least(n.change, 0))
    FROM walk w JOIN numbered n
        ON n.broker_name = w.broker_name AND n.isin = w.isin AND n.step = w.step + 1
), sales AS (
    FROM numbered JOIN walk USING (broker_name, isin, step) WHERE change < 0
), costs AS (
    SELECT s.id, sum(
        (least(s.used, p.bought) - greatest(s.used_before, p.bought - p.change)) * p.execution_price
    ) AS paid
    FROM sales s JOIN numbered p USING (broker_name, isin)
    WHERE p.change > 0 AND p.bought > s.used_before AND p.bought - p.change < s.used
    GROUP BY ALL
)
SELECT id, broker_name, isin, execution_date,
    (used - used_before)::DECIMAL(18, 8) AS matched_quantity,
    (quantity_executed - matched_quantity)::DECIMAL(18, 8) AS unmatched_quantity,
    round(coalesce(paid, 0), 2) AS cost,
    round((used - used_before) * execution_price, 2) AS proceeds,
    proceeds - cost AS gain
FROM sales LEFT JOIN costs USING (id)
