-- uses: checked_wallets
SELECT * EXCLUDE (reason) FROM checked_wallets WHERE reason IS NULL
