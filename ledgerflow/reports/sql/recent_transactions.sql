SELECT id, booking_date, bank_name, amount, counterpart, description
FROM bank_transactions
ORDER BY booking_date DESC, id
LIMIT 10
