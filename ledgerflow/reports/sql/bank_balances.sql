SELECT bank_name, count(*) AS transaction_count, sum(amount) AS balance,
    min(booking_date) AS earliest, max(booking_date) AS latest
FROM bank_transactions
GROUP BY bank_name
ORDER BY bank_name
