SELECT date_trunc('month', booking_date)::DATE AS month,
    sum(if(amount < 0, amount, 0)) AS expenses,
    sum(if(amount > 0, amount, 0)) AS income,
    sum(amount) AS net
FROM bank_transactions
GROUP BY month
ORDER BY month DESC
LIMIT 12
