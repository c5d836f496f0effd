WITH split AS (
    SELECT record_id, [nullif(trim(c, ' '), '') FOR c IN string_split(record_text, ',')] AS cells
    FROM manual_trade_records
), screened AS (
    SELECT *, [
        CASE WHEN regexp_full_match(c, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN c END
        FOR c IN cells
    ] AS numbers
    FROM split
)
SELECT record_id,
    CASE WHEN regexp_full_match(cells[1], '\d{4}-\d\d-\d\d') AND cells[1] > '0001'
        THEN try_cast(cells[1] AS DATE) END AS trade_date,
    cells[2] AS type,
    cells[3] AS isin,
    cells[4] AS name,
    try_cast(numbers[5] AS DECIMAL(18, 8)) AS shares,
    try_cast(numbers[6] AS DECIMAL(12, 4)) AS price,
    try_cast(numbers[7] AS DECIMAL(12, 2)) AS total,
    cells[8] AS currency
FROM screened
