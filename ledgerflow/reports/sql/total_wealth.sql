-- uses: securities_portfolio
SELECT *, bank_total + securities_total + crypto_total AS total
FROM (
    SELECT coalesce((SELECT sum(amount) FROM bank_transactions), 0) AS bank_total,
        coalesce((SELECT sum(total_quantity * avg_price) FROM securities_portfolio), 0)
            AS securities_total,
        coalesce((SELECT sum(balance_eur) FROM crypto_wallets), 0) AS crypto_total
)
