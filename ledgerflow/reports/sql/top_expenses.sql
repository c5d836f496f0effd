SELECT id, booking_date, counterpart, amount, description
FROM bank_transactions
WHERE amount < 0
ORDER BY amount, id
LIMIT 10
