-- uses: executed_orders
WITH RECURSIVE pairs AS (
    SELECT DISTINCT isin, security_name FROM securities_orders
    WHERE isin <> '' AND security_name <> ''
), connected(isin, other) AS (
    SELECT isin, isin FROM pairs
    UNION
    SELECT c.isin, b.isin
    FROM connected c
    JOIN pairs a ON a.isin = c.other
    JOIN pairs b ON b.security_name = a.security_name
)
SELECT isin, security_name, lineage_isin, count(*) OVER lineage AS pair_count,
    coalesce(sum(held) OVER lineage, 0) AS lineage_quantity
FROM pairs
JOIN (SELECT isin, min(other) AS lineage_isin FROM connected GROUP BY ALL) USING (isin)
LEFT JOIN (SELECT isin, security_name, sum(change) AS held FROM executed_orders GROUP BY ALL)
    USING (isin, security_name)
WINDOW lineage AS (PARTITION BY lineage_isin)
