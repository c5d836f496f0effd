-- uses: bank_feed_balances append_bank_transactions
WITH reported AS (
    SELECT bank_name, count(*) AS account_count, max(fetched_at)::DATE AS as_of,
        sum(balance) AS reported_balance
    FROM bank_feed_balances
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT coalesce(sum(amount), 0) FROM append_bank_transactions t
        WHERE t.bank_name = r.bank_name AND t.booking_date <= r.as_of
    ) AS ledger_balance
    FROM reported r
)
SELECT *, reported_balance - ledger_balance AS difference FROM compared
