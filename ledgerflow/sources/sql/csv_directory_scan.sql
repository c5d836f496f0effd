-- uses: export_records
SELECT kind, source_id, file_path, state, count(*) AS record_count
FROM export_records
GROUP BY ALL
UNION ALL
SELECT kind, source_id, NULL, 'missing', 0
FROM source_registry s
WHERE enabled AND kind IN ('bank_csv', 'broker_csv') AND NOT EXISTS (
    FROM export_records r WHERE r.kind = s.kind AND r.source_id = s.source_id AND r.state = 'read'
)
