-- uses: normalize_crypto_trades
FROM crypto_trades
UNION ALL
SELECT * EXCLUDE (page_id, pos, fetched_at), TIMESTAMP '2025-06-30 08:00:00'
FROM normalize_crypto_trades ANTI JOIN crypto_trades USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, page_id, pos) = 1
