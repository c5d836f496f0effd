-- uses: categorized_ledger
SELECT grouping(bank_name) = 0 AS by_bank, grouping(month) = 0 AS by_month,
    grouping(category) = 0 AS by_category, bank_name, month, category,
    count(*) AS transaction_count,
    sum(if(amount < 0, amount, 0)) AS expenses,
    sum(if(amount > 0, amount, 0)) AS income,
    sum(coalesce(amount, 0)) AS net
FROM categorized_ledger
GROUP BY CUBE (bank_name, month, category)
HAVING count(*) > 0
