-- uses: normalize_bank
SELECT bank_name, date_trunc('month', booking_date)::DATE AS month, count(*) AS transaction_count,
    sum(if(amount < 0, amount, 0)) AS expenses, sum(if(amount > 0, amount, 0)) AS income
FROM (FROM normalize_bank QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id) = 1)
GROUP BY ALL
