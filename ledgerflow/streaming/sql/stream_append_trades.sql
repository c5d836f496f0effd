-- uses: append_crypto_trades
FROM append_crypto_trades
