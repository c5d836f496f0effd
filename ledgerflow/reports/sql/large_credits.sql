SELECT id, booking_date, counterpart, amount
FROM bank_transactions
WHERE amount > 100
ORDER BY amount DESC, id
LIMIT 5
