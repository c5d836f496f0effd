SELECT bank_name, date_trunc('month', booking_date)::DATE AS month,
    sum(if(amount < 0, amount, 0)) AS expenses,
    sum(if(amount > 0, amount, 0)) AS income
FROM bank_transactions
GROUP BY ALL
ORDER BY month DESC, bank_name
