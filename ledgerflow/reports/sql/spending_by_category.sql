-- uses: categorized_ledger
SELECT category, sum(amount) AS total
FROM categorized_ledger
WHERE amount < 0
GROUP BY ALL
ORDER BY total, category
