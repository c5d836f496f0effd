-- uses: normalize_bank_feed
FROM bank_transactions
UNION ALL
SELECT id, booking_date, amount, currency, counterpart, description, bank_name,
    TIMESTAMP '2025-06-30 08:00:00'
FROM normalize_bank_feed ANTI JOIN bank_transactions USING (id)
WHERE fetched_at::DATE - booking_date BETWEEN 0 AND 90
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY fetched_at, response_id, account_pos, entry_pos
) = 1
