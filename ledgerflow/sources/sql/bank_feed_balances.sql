-- uses: reported_accounts
SELECT source_id, account.iban AS iban, bank_name,
    try_cast(account.balance AS DECIMAL(12, 2)) AS balance, fetched_at
FROM reported_accounts
WHERE iban IS NOT NULL AND balance IS NOT NULL
    AND regexp_full_match(trim(account.balance, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
QUALIFY row_number() OVER (
    PARTITION BY source_id, iban ORDER BY fetched_at DESC, response_id DESC, account_pos DESC
) = 1
