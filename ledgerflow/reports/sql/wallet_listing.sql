SELECT id, wallet_name, asset_symbol, balance, balance_eur
FROM crypto_wallets
ORDER BY balance_eur DESC, id
