-- uses: checked_bank_records checked_order_records
SELECT kind, record_id, source_id, file_path, reason, record_text
FROM (FROM checked_bank_records UNION ALL BY NAME FROM checked_order_records)
WHERE reason IS NOT NULL
