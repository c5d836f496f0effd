SELECT id, bank_name, booking_date, counterpart, amount,
    count(*) OVER history AS history_count, avg(amount) OVER history AS history_mean
FROM bank_transactions
WHERE amount < 0 AND bank_name IS NOT NULL AND booking_date IS NOT NULL
WINDOW history AS (
    PARTITION BY bank_name ORDER BY booking_date
    RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY history_count >= 10 AND amount * history_count < 10 * sum(amount) OVER history
