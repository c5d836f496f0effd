-- uses: normalize_bank
WITH RECURSIVE payments AS (
    SELECT regexp_replace(lower(counterpart), '[\pZ\t-\r\x85]+', ' ', 'g') AS name, amount,
        regexp_replace(account_iban, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS account
    FROM (FROM normalize_bank QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id) = 1)
    WHERE counterpart <> 'Unbekannt'
), links AS (
    SELECT DISTINCT name, account FROM payments WHERE account NOT IN ('', 'N/A')
), connected(name, other) AS (
    SELECT name, name FROM payments
    UNION
    SELECT c.name, b.name
    FROM connected c JOIN links a ON a.name = c.other JOIN links b ON b.account = a.account
), resolved AS (
    SELECT name, min(other) AS payee FROM connected GROUP BY ALL
)
FROM resolved JOIN (
    SELECT payee, count(DISTINCT name) AS name_count, count(*) AS transaction_count,
        sum(amount) AS total
    FROM payments JOIN resolved USING (name)
    GROUP BY ALL
) USING (payee)
