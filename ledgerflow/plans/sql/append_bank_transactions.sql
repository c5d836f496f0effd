-- uses: normalize_bank normalize_bank_feed
FROM bank_transactions
UNION ALL
SELECT id, booking_date, amount, currency, counterpart, description, bank_name,
    TIMESTAMP '2025-06-30 08:00:00'
FROM (
    FROM normalize_bank
    UNION ALL BY NAME
    FROM normalize_bank_feed WHERE booking_date BETWEEN '2025-04-01' AND '2025-06-30'
) ANTI JOIN bank_transactions USING (id)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY record_id NULLS LAST, fetched_at, response_id, account_pos, entry_pos
) = 1
