-- uses: checked_feed_entries
SELECT response_id, account_pos, entry_pos, fetched_at, id, booking_date, amount, currency,
    counterpart, description, bank_name, account_iban
FROM checked_feed_entries
WHERE reason IS NULL
