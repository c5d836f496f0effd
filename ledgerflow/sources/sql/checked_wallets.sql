-- uses: page_elements
SELECT page_id, pos, fetched_at, id,
    attributes ->> 'name' AS wallet_name,
    coalesce(nullif(attributes ->> 'cryptocoin_symbol', ''), attributes ->> 'fiat_symbol')
        AS asset_symbol,
    attributes ->> 'type' AS asset_type,
    try_cast(numbers['balance'] AS DECIMAL(18, 8)) AS balance,
    try_cast(numbers['balance_eur'] AS DECIMAL(12, 2)) AS balance_eur,
    coalesce((attributes ->> 'is_default') = 'true', false) AS is_default,
    CASE WHEN id IS NULL THEN 'missing_id'
         WHEN balance IS NULL OR balance_eur IS NULL
              OR json_type(element, '$.attributes') = 'NULL' THEN 'bad_number' END AS reason
FROM page_elements
WHERE kind = 'wallet'
