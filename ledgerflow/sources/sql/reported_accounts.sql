SELECT source_id, source_name AS bank_name, response_id, fetched_at,
    (generate_subscripts(accounts, 1) - 1)::INTEGER AS account_pos, unnest(accounts) AS account
FROM bank_feed_responses JOIN source_registry USING (source_id)
WHERE kind = 'bank_feed' AND enabled
