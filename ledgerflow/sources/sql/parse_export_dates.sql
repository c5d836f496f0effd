-- uses: bank_csv_scan broker_csv_scan
WITH counted AS (
    SELECT kind, cell, count(*) AS cell_count,
        regexp_replace(cell, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS text
    FROM (
        SELECT 'bank_csv' AS kind, date_cell AS cell FROM bank_csv_scan
        UNION ALL
        SELECT 'broker_csv', unnest([created_cell, executed_cell]) FROM broker_csv_scan
    )
    WHERE cell IS NOT NULL
    GROUP BY kind, cell
), parsed AS (
    SELECT *, CASE
        WHEN regexp_full_match(text, '\d\d?\.\d\d?\.\d{4}') THEN try_strptime(text, '%d.%m.%Y')
        WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?') THEN try_strptime(text, '%Y-%m-%d')
        WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(text, '%d/%m/%Y')
        WHEN regexp_full_match(text, '\d\d?\.\d\d?\.\d\d') AND kind = 'broker_csv'
            THEN try_strptime(text, '%d.%m.%y')
        END::DATE AS day
    FROM counted
)
SELECT kind, cell, cell_count, CASE WHEN year(day) > 0 THEN day END AS parsed_date FROM parsed
