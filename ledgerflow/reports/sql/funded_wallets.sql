SELECT id, asset_symbol, balance, balance_eur
FROM crypto_wallets
WHERE balance > 0
ORDER BY balance_eur DESC, id
