-- uses: export_cells
SELECT record_id, source_id,
    cells[texts[1]] AS name_cell,
    cells[texts[2]] AS isin_cell,
    cells[texts[5]] AS wkn_cell,
    cells['Anzahl'] AS quantity_cell,
    cells[texts[6]] AS status_cell,
    cells[texts[7]] AS type_cell,
    cells[texts[8]] AS created_cell,
    cells[texts[3]] AS direction_cell,
    cells['Wert'] AS value_cell,
    cells[texts[4]] AS executed_cell,
    CASE WHEN is_default THEN cells['Ausführung Kurs'] END AS price_cell,
    CASE WHEN is_default THEN cells['Anzahl ausgeführt'] END AS filled_cell,
    len([n FOR n IN texts IF map_contains(cells, n) AND cells[n] IS NULL]) > 0 AS is_short
FROM (
    SELECT *, coalesce(layout, 'finanzen_zero') = 'finanzen_zero' AS is_default,
        ['Name', 'ISIN', 'Richtung'] || CASE WHEN is_default
            THEN ['Ausführung Datum', 'WKN', 'Status', 'Orderart', 'Erstellt Datum']
            ELSE ['Datum'] END AS texts
    FROM export_cells
    WHERE kind = 'broker_csv'
)
