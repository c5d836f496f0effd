SELECT asset_symbol, coalesce(wallets, 0) AS wallet_count, coalesce(trades, 0) AS trade_count,
    coalesce(held, 0) AS wallet_balance, coalesce(traded, 0) AS traded_shares,
    wallet_balance - traded_shares AS difference
FROM (
    SELECT asset_symbol, count(*) AS wallets, sum(balance) AS held FROM crypto_wallets GROUP BY ALL
) FULL JOIN (
    SELECT asset_symbol, count(*) AS trades,
        sum(CASE type WHEN 'buy' THEN shares WHEN 'sell' THEN -shares END) AS traded
    FROM crypto_trades
    GROUP BY ALL
) USING (asset_symbol)
WHERE asset_symbol IS NOT NULL
