-- uses: checked_bank_records checked_order_records checked_feed_entries
SELECT kind, source_id, file_path, source_name,
    count(*) FILTER (reason IS NULL) AS accepted, count(reason) AS rejected
FROM (FROM checked_bank_records UNION ALL BY NAME FROM checked_order_records)
GROUP BY ALL
UNION ALL
SELECT kind, source_id, NULL, source_name, count(entry_pos) - count(reason), count(reason)
FROM source_registry LEFT JOIN checked_feed_entries USING (source_id)
WHERE kind = 'bank_feed' AND enabled
GROUP BY ALL
