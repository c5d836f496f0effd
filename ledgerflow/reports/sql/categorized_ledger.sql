SELECT *, date_trunc('month', booking_date)::DATE AS month,
    CASE WHEN regexp_matches(counterpart, 'REWE|EDEKA') THEN 'Groceries'
         WHEN contains(counterpart, 'AMAZON') THEN 'Shopping'
         ELSE 'Other' END AS category
FROM bank_transactions
