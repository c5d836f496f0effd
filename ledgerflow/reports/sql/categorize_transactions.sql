-- uses: categorized_ledger
SELECT id, counterpart, amount, category FROM categorized_ledger
