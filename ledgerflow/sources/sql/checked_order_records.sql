-- uses: export_cells broker_csv_scan parse_export_dates parse_export_numbers
WITH typed AS (
    SELECT r.*, s.is_short, coalesce(q.id_text, '0.0') AS quantity_text,
        '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$' AS padding,
        regexp_replace(coalesce(name_cell, ''), padding, '', 'g') AS security_name,
        regexp_replace(coalesce(isin_cell, ''), padding, '', 'g') AS isin,
        regexp_replace(coalesce(wkn_cell, ''), padding, '', 'g') AS wkn,
        regexp_replace(coalesce(direction_cell, ''), padding, '', 'g') AS direction,
        regexp_replace(coalesce(type_cell, ''), padding, '', 'g') AS order_type,
        regexp_replace(coalesce(status_cell, ''), padding, '', 'g') AS status,
        try_cast(round(coalesce(q.parsed_value, 0), 8) AS DECIMAL(18, 8)) AS quantity,
        try_cast(round(coalesce(f.parsed_value, 0), 8) AS DECIMAL(18, 8)) AS quantity_executed,
        try_cast(round(coalesce(v.parsed_value, 0), 2) AS DECIMAL(12, 2)) AS value,
        try_cast(round(coalesce(p.parsed_value, 0), 4) AS DECIMAL(12, 4)) AS execution_price,
        e.parsed_date AS execution_date,
        c.parsed_date AS created_date
    FROM broker_csv_scan s
    JOIN export_cells r ON r.kind = 'broker_csv' AND r.record_id = s.record_id
    LEFT JOIN parse_export_numbers q ON q.kind = r.kind AND q.cell = s.quantity_cell
    LEFT JOIN parse_export_numbers f ON f.kind = r.kind AND f.cell = s.filled_cell
    LEFT JOIN parse_export_numbers v ON v.kind = r.kind AND v.cell = s.value_cell
    LEFT JOIN parse_export_numbers p ON p.kind = r.kind AND p.cell = s.price_cell
    LEFT JOIN parse_export_dates e ON e.kind = r.kind AND e.cell = s.executed_cell
    LEFT JOIN parse_export_dates c ON c.kind = r.kind AND c.cell = s.created_cell
)
SELECT *,
    md5(concat_ws(
        '_', source_id, isin, coalesce(created_date::VARCHAR, 'None'), quantity_text, direction
    )) AS id,
    source_name AS broker_name,
    'EUR' AS currency,
    CASE WHEN contains(record_text, chr(65533)) THEN 'bad_encoding'
         WHEN is_short THEN 'short_row'
         WHEN security_name = '' THEN 'missing_name'
         WHEN isin = '' THEN 'missing_isin'
         WHEN quantity IS NULL OR quantity_executed IS NULL OR value IS NULL
              OR execution_price IS NULL THEN 'overflow' END AS reason
FROM typed
