-- uses: export_cells bank_csv_scan parse_export_dates parse_export_numbers
WITH typed AS (
    SELECT r.*, s.is_short, s.iban_cell, d.parsed_date AS booking_date, n.parsed_value, n.id_text,
        try_cast(round(n.parsed_value, 2) AS DECIMAL(12, 2)) AS amount,
        '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$' AS padding,
        regexp_replace(coalesce(counterpart_cell, 'Unbekannt'), padding, '', 'g') AS payee,
        regexp_replace(coalesce(description_cell, ''), padding, '', 'g') AS purpose,
        regexp_replace(coalesce(card_cell, ''), padding, '', 'g') AS card,
        regexp_replace(purpose || if(card = '', '', ' | Karte: ' || card), padding, '', 'g')
            AS description
    FROM bank_csv_scan s
    JOIN export_cells r ON r.kind = 'bank_csv' AND r.record_id = s.record_id
    LEFT JOIN parse_export_dates d ON d.kind = r.kind AND d.cell = s.date_cell
    LEFT JOIN parse_export_numbers n ON n.kind = r.kind AND n.cell = s.amount_cell
)
SELECT *,
    md5(concat_ws('_', source_id, booking_date, id_text, payee, left(description, 50))) AS id,
    'EUR' AS currency,
    if(payee = '', 'Unbekannt', payee) AS counterpart,
    source_name AS bank_name,
    if(coalesce(layout, 'c24') = 'c24' AND map_contains(cells, 'IBAN'), iban_cell, 'N/A')
        AS account_iban,
    CASE WHEN contains(record_text, chr(65533)) THEN 'bad_encoding'
         WHEN is_short THEN 'short_row'
         WHEN booking_date IS NULL THEN 'bad_date'
         WHEN parsed_value IS NULL THEN 'bad_amount'
         WHEN amount IS NULL THEN 'overflow' END AS reason
FROM typed
