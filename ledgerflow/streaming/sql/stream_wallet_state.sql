-- uses: upsert_wallets
FROM upsert_wallets
