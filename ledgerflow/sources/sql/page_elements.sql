-- uses: exchange_pages
-- Each element of a page, with the texts of the numbers it may hold: '0' if absent, null if bad.
WITH elements AS (
    SELECT kind, page_id, fetched_at, (generate_subscripts(data, 1) - 1)::INTEGER AS pos,
        unnest(data) AS element
    FROM exchange_pages
), opened AS (
    SELECT *, element ->> 'id' AS id, element -> 'attributes' AS attributes FROM elements
)
SELECT *, map_from_entries([
    (path, CASE
        WHEN json_type(attributes, '$.' || path) IS NULL THEN '0'
        WHEN regexp_full_match(
            trim(attributes ->> ('$.' || path), ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        ) THEN attributes ->> ('$.' || path) END)
    FOR path IN [
        'amount_cryptocoin', 'price', 'amount_fiat', 'fee.amount', 'balance', 'balance_eur'
    ]
]) AS numbers
FROM opened
