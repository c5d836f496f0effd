-- uses: stream_append_bank
SELECT bank_name, date_trunc('month', booking_date)::DATE AS month, count(*) AS transaction_count,
    sum(if(amount < 0, amount, 0)) AS expenses, sum(if(amount > 0, amount, 0)) AS income
FROM stream_append_bank
GROUP BY ALL
