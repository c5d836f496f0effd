-- uses: normalize_wallets
-- A stored wallet counts as its own earliest reading.
SELECT DISTINCT id,
    first_value(wallet_name) OVER readings AS wallet_name,
    first_value(asset_symbol) OVER readings AS asset_symbol,
    first_value(asset_type) OVER readings AS asset_type,
    last_value(balance) OVER readings AS balance,
    last_value(balance_eur) OVER readings AS balance_eur,
    first_value(is_default) OVER readings AS is_default,
    last_value(synced_at) OVER readings AS synced_at
FROM (
    FROM crypto_wallets
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2025-06-30 08:00:00' AS synced_at FROM normalize_wallets
)
WINDOW readings AS (
    PARTITION BY id ORDER BY fetched_at NULLS FIRST, page_id, pos
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
