WITH payments AS (
    SELECT bank_name, counterpart, if(amount < 0, 'expense', 'income') AS side, booking_date,
        sum(amount) AS paid
    FROM bank_transactions
    WHERE amount <> 0 AND bank_name IS NOT NULL AND counterpart IS NOT NULL
        AND booking_date IS NOT NULL
    GROUP BY ALL
), spaced AS (
    SELECT *, booking_date - lag(booking_date) OVER (
        PARTITION BY bank_name, counterpart, side ORDER BY booking_date
    ) AS gap
    FROM payments
)
SELECT bank_name, counterpart, side,
    CASE WHEN count_if(gap BETWEEN 26 AND 35) >= 0.8 * count(gap) THEN 'monthly'
         WHEN count_if(gap BETWEEN 85 AND 97) >= 0.8 * count(gap) THEN 'quarterly' END AS cadence,
    count(*) AS payment_count, min(booking_date) AS first_date, max(booking_date) AS last_date,
    quantile_disc(paid, 0.5) AS typical_amount, last(paid ORDER BY booking_date) AS last_amount
FROM spaced
GROUP BY bank_name, counterpart, side
HAVING payment_count >= 4 AND cadence IS NOT NULL
