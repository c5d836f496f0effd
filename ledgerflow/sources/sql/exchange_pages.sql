-- Trade and wallet pages, each with its data list if it has one.
SELECT *, CASE WHEN json_type(try_cast(body AS JSON), '$.data') = 'ARRAY'
    THEN json_extract(body, '$.data[*]') END AS data
FROM (
    SELECT 'trade' AS kind, * FROM crypto_trade_pages
    UNION ALL BY NAME
    SELECT 'wallet' AS kind, * FROM crypto_wallet_pages
)
