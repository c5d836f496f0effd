SELECT (SELECT count(*) FROM crypto_wallets) AS wallet_count,
    (SELECT count(*) FROM crypto_trades) AS trade_count
