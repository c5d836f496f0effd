-- uses: normalize_bank
SELECT * EXCLUDE (source_id, account_iban) FROM normalize_bank WHERE booking_date >= '2025-04-01'
