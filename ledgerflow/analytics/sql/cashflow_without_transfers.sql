-- uses: internal_transfers
SELECT date_trunc('month', booking_date)::DATE AS month,
    sum(if(amount < 0, amount, 0)) AS expenses,
    sum(if(amount > 0, amount, 0)) AS income,
    sum(amount) AS net
FROM bank_transactions
WHERE id NOT IN (SELECT debit_id FROM internal_transfers)
    AND id NOT IN (SELECT credit_id FROM internal_transfers)
GROUP BY month
ORDER BY month DESC
