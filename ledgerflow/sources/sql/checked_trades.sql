-- uses: page_elements
SELECT page_id, pos, fetched_at, id,
    CASE WHEN regexp_matches(written, '^\d{4}-\d\d-\d\d') AND written > '0001'
        THEN try_cast(left(written, 10) AS DATE) END AS trade_date,
    attributes ->> 'type' AS type,
    coalesce(nullif(attributes ->> 'cryptocoin_symbol', ''), attributes ->> 'asset_symbol')
        AS asset_symbol,
    attributes ->> 'type_string' AS asset_type,
    try_cast(numbers['amount_cryptocoin'] AS DECIMAL(18, 8)) AS shares,
    try_cast(numbers['price'] AS DECIMAL(12, 4)) AS price_eur,
    try_cast(numbers['amount_fiat'] AS DECIMAL(12, 2)) AS total_eur,
    try_cast(numbers['fee.amount'] AS DECIMAL(12, 4)) AS fee_eur,
    CASE WHEN id IS NULL THEN 'missing_id'
         WHEN trade_date IS NULL THEN 'bad_date'
         WHEN shares IS NULL OR price_eur IS NULL OR total_eur IS NULL OR fee_eur IS NULL
              OR json_type(attributes, '$.fee') = 'NULL' THEN 'bad_number' END AS reason
FROM (SELECT *, attributes ->> '$.time.date_iso8601' AS written FROM page_elements)
WHERE kind = 'trade'
