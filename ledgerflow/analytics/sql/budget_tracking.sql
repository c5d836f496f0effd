-- uses: categorized_ledger
SELECT bank_name, month, category, budget, max(so_far) AS spent, budget - spent AS remaining,
    min(booking_date) FILTER (so_far > budget) AS exceeded_on
FROM (
    SELECT *, if(category = 'Other', 1500, 100)::DECIMAL(12, 2) AS budget,
        sum(-amount) OVER (PARTITION BY bank_name, month, category ORDER BY booking_date) AS so_far
    FROM categorized_ledger
    WHERE amount < 0 AND bank_name IS NOT NULL AND booking_date IS NOT NULL
)
GROUP BY bank_name, month, category, budget
