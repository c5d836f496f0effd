SELECT bank_name,
    (row_number() OVER (PARTITION BY bank_name ORDER BY spent DESC, counterpart))::INTEGER AS place,
    counterpart, payment_count, spent,
    spent::DOUBLE / sum(spent) OVER (PARTITION BY bank_name) AS share
FROM (
    SELECT bank_name, counterpart, count(*) AS payment_count, sum(-amount) AS spent
    FROM bank_transactions
    WHERE amount < 0 AND bank_name IS NOT NULL AND counterpart IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 5
