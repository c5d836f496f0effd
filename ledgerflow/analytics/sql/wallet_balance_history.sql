-- uses: normalize_wallets
WITH flagged AS (
    SELECT *, row_number() OVER wallet AS reading_no,
        balance IS DISTINCT FROM lag(balance) OVER wallet AS changed
    FROM normalize_wallets
    WINDOW wallet AS (PARTITION BY id ORDER BY fetched_at, page_id, pos)
), numbered AS (
    SELECT *, (count_if(changed) OVER (PARTITION BY id ORDER BY reading_no))::INTEGER AS period_no
    FROM flagged
)
SELECT id, period_no, balance, arg_max(balance_eur, reading_no) AS balance_eur,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY period_no) AS valid_to,
    count(*) AS reading_count
FROM numbered
GROUP BY id, period_no, balance
