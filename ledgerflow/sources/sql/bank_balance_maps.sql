-- uses: bank_feed_balances
SELECT source_name AS bank_name,
    map_from_entries(coalesce(list((iban, balance) ORDER BY iban) FILTER (iban IS NOT NULL), []))
        AS balances,
    count(iban) AS account_count
FROM (
    SELECT source_name, max(source_id) AS source_id
    FROM source_registry WHERE kind = 'bank_feed' AND enabled GROUP BY ALL
) LEFT JOIN bank_feed_balances USING (source_id)
GROUP BY source_name
