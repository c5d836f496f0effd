-- uses: reported_accounts
SELECT DISTINCT source_id, account.iban AS iban, account.type AS account_type, bank_name
FROM reported_accounts
WHERE account.iban IS NOT NULL
