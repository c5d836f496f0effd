-- Bank and broker records with their source and the state of their file.
SELECT r.*, s.source_name, s.layout,
    CASE WHEN s.source_id IS NULL THEN 'unregistered'
         WHEN s.enabled IS NOT TRUE THEN 'disabled'
         WHEN r.file_path = s.csv_path THEN 'read'
         WHEN starts_with(r.file_path, s.csv_path)
              AND regexp_full_match(r.file_path[length(s.csv_path) + 1:], '/[^/]*\.csv') THEN 'read'
         ELSE 'ignored' END AS state
FROM (
    SELECT 'bank_csv' AS kind, ',' AS separator, * FROM bank_export_records
    UNION ALL
    SELECT 'broker_csv', ';', * FROM broker_export_records
) r
LEFT JOIN source_registry s ON s.kind = r.kind AND s.source_id = r.source_id
