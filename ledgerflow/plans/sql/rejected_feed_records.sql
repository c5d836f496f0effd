-- uses: exchange_pages checked_trades checked_wallets checked_feed_entries
FROM (
    SELECT 'bank_feed' AS kind, response_id AS document_id, account_pos AS pos, entry_pos, reason
    FROM checked_feed_entries
    UNION ALL SELECT 'trade', page_id, pos, NULL, reason FROM checked_trades
    UNION ALL SELECT 'wallet', page_id, pos, NULL, reason FROM checked_wallets
    UNION ALL SELECT kind, page_id, NULL, NULL, 'bad_page' FROM exchange_pages WHERE data IS NULL
)
WHERE reason IS NOT NULL
