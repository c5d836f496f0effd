-- uses: export_cells
SELECT record_id, source_id,
    cells[names[1]] AS date_cell,
    cells[names[2]] AS amount_cell,
    cells[names[3]] AS counterpart_cell,
    cells[names[4]] AS description_cell,
    cells[names[5]] AS card_cell,
    cells[names[6]] AS iban_cell,
    len([n FOR n IN names[:5] IF map_contains(cells, n) AND cells[n] IS NULL]) > 0 AS is_short
FROM (
    SELECT *, CASE WHEN coalesce(layout, 'c24') = 'c24'
        THEN ['Buchungsdatum', 'Betrag', 'Zahlungsempfänger', 'Verwendungszweck', 'Karteneinsatz',
              'IBAN']
        ELSE ['Datum', 'Betrag', 'Empfänger', 'Verwendungszweck'] END AS names
    FROM export_cells
    WHERE kind = 'bank_csv'
)
