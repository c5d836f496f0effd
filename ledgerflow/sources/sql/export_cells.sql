-- uses: export_records
-- Each record that is read, with a map from its header names to its cells.
WITH split AS (
    SELECT *, [
        [
            CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN CASE separator
                WHEN ',' THEN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
                ELSE regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1) END
        ]
        FOR line IN [ltrim(header_text, chr(65279)), record_text]
    ] AS lines
    FROM export_records
    WHERE state = 'read'
)
SELECT * EXCLUDE (lines), map_from_entries([
    (name, lines[2][len(lines[1]) + 1 - list_position(list_reverse(lines[1]), name)])
    FOR name IN list_distinct(lines[1])
]) AS cells
FROM split
