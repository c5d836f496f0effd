-- uses: normalize_bank normalize_bank_feed
SELECT origin, place::INTEGER AS place, booking_date, bank_name, amount,
    left(counterpart, 30) AS counterpart
FROM (
    SELECT 'csv' AS origin, row_number() OVER (ORDER BY booking_date DESC, record_id) AS place, *
    FROM normalize_bank
    UNION ALL BY NAME
    SELECT 'feed' AS origin, row_number() OVER (
        ORDER BY booking_date DESC, fetched_at, response_id, account_pos, entry_pos
    ) AS place, *
    FROM normalize_bank_feed
    WHERE booking_date BETWEEN '2025-05-31' AND '2025-06-30'
)
WHERE place <= 5
