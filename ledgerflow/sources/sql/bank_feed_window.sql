-- uses: normalize_bank_feed
SELECT * EXCLUDE (fetched_at)
FROM normalize_bank_feed
WHERE booking_date BETWEEN '2025-05-31' AND '2025-06-30'
