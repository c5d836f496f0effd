-- uses: export_cells
WITH expecting AS (
    SELECT *, CASE
        WHEN kind = 'bank_csv' AND coalesce(layout, 'c24') = 'c24' THEN [
            'Buchungsdatum', 'Betrag', 'Zahlungsempfänger', 'Verwendungszweck', 'Karteneinsatz',
            'IBAN'
        ]
        WHEN kind = 'bank_csv' THEN ['Datum', 'Betrag', 'Empfänger', 'Verwendungszweck']
        WHEN coalesce(layout, 'finanzen_zero') = 'finanzen_zero' THEN [
            'Name', 'ISIN', 'WKN', 'Anzahl', 'Status', 'Orderart', 'Erstellt Datum', 'Richtung',
            'Wert', 'Ausführung Datum', 'Ausführung Kurs', 'Anzahl ausgeführt'
        ]
        ELSE ['Name', 'ISIN', 'Anzahl', 'Richtung', 'Wert', 'Datum'] END AS names
    FROM export_cells
)
SELECT *, count(*) AS record_count
FROM (
    SELECT kind, source_id, file_path, header_text,
        array_to_string([n FOR n IN names IF NOT map_contains(cells, n)], ', ') AS missing_columns,
        NOT contains(header_text, separator) AS wrong_separator
    FROM expecting
)
WHERE missing_columns <> ''
GROUP BY ALL
