-- uses: normalize_bank normalize_bank_feed
WITH exported AS (
    FROM normalize_bank QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id) = 1
), fed AS (
    FROM normalize_bank_feed
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY fetched_at, response_id, account_pos, entry_pos
    ) = 1
)
SELECT *, least(csv_count, feed_count) AS double_count,
    (double_count * amount)::DECIMAL(38, 2) AS double_amount
FROM (SELECT bank_name, booking_date, amount, count(*) AS csv_count FROM exported GROUP BY ALL)
JOIN (SELECT bank_name, booking_date, amount, count(*) AS feed_count FROM fed GROUP BY ALL)
    USING (bank_name, booking_date, amount)
