SELECT DISTINCT bank_name, booking_date,
    sum(amount) OVER (PARTITION BY bank_name, booking_date) AS day_net,
    sum(amount) OVER account AS balance,
    sum(if(amount < 0, amount, 0)) OVER (account RANGE INTERVAL 29 DAYS PRECEDING) AS expenses_30d
FROM bank_transactions
WHERE bank_name IS NOT NULL AND booking_date IS NOT NULL AND amount IS NOT NULL
WINDOW account AS (PARTITION BY bank_name ORDER BY booking_date)
