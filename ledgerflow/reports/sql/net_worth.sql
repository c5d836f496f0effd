SELECT snapshot_date, sum(value_eur) AS total_value_eur FROM portfolio_snapshots GROUP BY ALL
