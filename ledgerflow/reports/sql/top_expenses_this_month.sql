SELECT id, booking_date, counterpart, amount, bank_name
FROM bank_transactions
WHERE amount < 0 AND booking_date >= '2025-06-01'
ORDER BY amount, id
LIMIT 10
