-- uses: portfolio_valuation
SELECT isin, security_name, total_quantity, avg_price FROM portfolio_valuation
