-- uses: checked_bank_records
SELECT record_id, source_id, id, booking_date, amount, currency, counterpart, description,
    bank_name, account_iban
FROM checked_bank_records
WHERE reason IS NULL
