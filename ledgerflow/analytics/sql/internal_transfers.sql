SELECT d.id AS debit_id, c.id AS credit_id, d.bank_name AS from_bank, c.bank_name AS to_bank,
    d.booking_date, (c.booking_date - d.booking_date)::INTEGER AS lag_days, c.amount
FROM bank_transactions d JOIN bank_transactions c
    ON c.amount = -d.amount AND c.currency = d.currency AND c.description = d.description
WHERE d.amount < 0 AND d.description <> '' AND d.bank_name <> c.bank_name
    AND lag_days BETWEEN 0 AND 3
QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY lag_days, c.id) = 1
    AND row_number() OVER (PARTITION BY c.id ORDER BY lag_days, d.id) = 1
