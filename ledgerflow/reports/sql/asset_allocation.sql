WITH types AS (
    SELECT snapshot_date, asset_type, count(*) AS asset_count,
        sum(coalesce(value_eur, 0)) AS value_eur,
        dense_rank() OVER (ORDER BY snapshot_date) AS date_no
    FROM portfolio_snapshots
    GROUP BY snapshot_date, asset_type
)
SELECT t.* EXCLUDE (date_no),
    t.value_eur::DOUBLE / nullif(sum(t.value_eur) OVER (PARTITION BY t.snapshot_date), 0) AS share,
    CASE WHEN t.date_no > 1 THEN t.value_eur - coalesce(p.value_eur, 0) END AS change_eur
FROM types t
LEFT JOIN types p ON p.date_no = t.date_no - 1 AND p.asset_type IS NOT DISTINCT FROM t.asset_type
