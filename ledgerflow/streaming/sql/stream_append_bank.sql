-- uses: normalize_bank
FROM bank_transactions
UNION ALL
SELECT * EXCLUDE (record_id, source_id, account_iban), TIMESTAMP '2025-06-30 08:00:00'
FROM normalize_bank ANTI JOIN bank_transactions USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id) = 1
