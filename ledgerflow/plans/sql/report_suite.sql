-- uses: recent_transactions top_expenses large_credits bank_balances monthly_cashflow
-- uses: recent_executed_orders portfolio_valuation funded_wallets total_wealth
SELECT report, row_count, coalesce(total, 0)::DOUBLE AS total
FROM (
    SELECT 'recent_transactions', count(*), sum(amount) FROM recent_transactions
    UNION ALL SELECT 'top_expenses', count(*), sum(amount) FROM top_expenses
    UNION ALL SELECT 'large_credits', count(*), sum(amount) FROM large_credits
    UNION ALL SELECT 'bank_balances', count(*), sum(balance) FROM bank_balances
    UNION ALL SELECT 'monthly_cashflow', count(*), sum(net) FROM monthly_cashflow
    UNION ALL SELECT 'recent_executed_orders', count(*), sum(value) FROM recent_executed_orders
    UNION ALL SELECT 'portfolio_valuation', count(*), sum(position_value) FROM portfolio_valuation
    UNION ALL SELECT 'funded_wallets', count(*), sum(balance_eur) FROM funded_wallets
    UNION ALL SELECT 'total_wealth', count(*), sum(total) FROM total_wealth
) AS reports(report, row_count, total)
