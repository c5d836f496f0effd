SELECT asset_symbol, month, count(*) AS trade_count,
    coalesce(sum(total_eur) FILTER (type = 'buy'), 0) AS bought_eur,
    coalesce(sum(total_eur) FILTER (type = 'sell'), 0) AS sold_eur,
    coalesce(sum(fee_eur), 0) AS fees_eur,
    sum(change) AS net_shares,
    sum(sum(change)) OVER (PARTITION BY asset_symbol ORDER BY month) AS cumulative_shares,
    sum(weight * price_eur) / sum(weight) AS mean_price
FROM (
    SELECT *, date_trunc('month', trade_date)::DATE AS month,
        coalesce(if(type = 'buy', shares, -shares), 0) AS change,
        CASE WHEN shares > 0 AND price_eur > 0 THEN shares::DOUBLE END AS weight
    FROM crypto_trades
    WHERE type IN ('buy', 'sell') AND asset_symbol IS NOT NULL AND trade_date IS NOT NULL
)
GROUP BY asset_symbol, month
