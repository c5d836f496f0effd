SELECT kind, source_id, source_name, last_delivery,
    (DATE '2025-06-30' - last_delivery::DATE)::INTEGER AS silent_days,
    CASE WHEN silent_days <= 7 THEN 'current' WHEN silent_days > 7 THEN 'stale' ELSE 'never' END
        AS state
FROM source_registry LEFT JOIN (
    SELECT kind, source_id, max(arrived_at) AS last_delivery
    FROM (
        SELECT 'bank_csv', source_id, received_at FROM bank_export_records
        UNION ALL SELECT 'broker_csv', source_id, received_at FROM broker_export_records
        UNION ALL SELECT 'bank_feed', source_id, fetched_at FROM bank_feed_responses
    ) AS deliveries(kind, source_id, arrived_at)
    WHERE arrived_at <= '2025-06-30 08:00:00'
    GROUP BY ALL
) USING (kind, source_id)
WHERE enabled
