-- uses: bank_csv_scan broker_csv_scan
WITH counted AS (
    SELECT kind, cell, count(*) AS cell_count
    FROM (
        SELECT 'bank_csv' AS kind, amount_cell AS cell FROM bank_csv_scan
        UNION ALL
        SELECT 'broker_csv', unnest([quantity_cell, filled_cell, value_cell, price_cell])
        FROM broker_csv_scan
    )
    WHERE cell IS NOT NULL
    GROUP BY ALL
), parsed AS (
    SELECT *,
        replace(replace(cell, '€', ''), 'EUR', '') AS padded,
        regexp_replace(padded, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS bare,
        if(bare LIKE '%,%', replace(replace(bare, '.', ''), ',', '.'), bare) AS text,
        coalesce(
            CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(text AS DECIMAL(28, 10)) END,
            CASE WHEN kind = 'broker_csv' THEN 0 END
        ) AS parsed_value
    FROM counted
)
SELECT kind, cell, cell_count, parsed_value,
    regexp_replace(rtrim(parsed_value::VARCHAR, '0'), '\.$', '.0') AS id_text
FROM parsed
