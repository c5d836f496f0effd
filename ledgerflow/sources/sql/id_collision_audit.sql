-- uses: export_records normalize_bank normalize_orders
WITH contents AS (
    SELECT 'bank_csv' AS kind, record_id, id, json_array(counterpart, description) AS content
    FROM normalize_bank
    UNION ALL
    SELECT 'broker_csv', record_id, id,
        json_array(status, quantity_executed::VARCHAR, value, execution_price, execution_date)
    FROM normalize_orders
), located AS (
    SELECT *, count(*) OVER (PARTITION BY kind, id, file_path) AS in_file
    FROM contents JOIN export_records USING (kind, record_id)
)
SELECT kind, id, count(*) AS row_count, count(DISTINCT file_path) AS file_count,
    max(in_file) AS most_in_one_file, count(DISTINCT content) AS variant_count,
    min(record_id) AS first_record_id
FROM located
GROUP BY kind, id
HAVING most_in_one_file > 1 OR variant_count > 1
