-- uses: reported_accounts
WITH entries AS (
    SELECT * EXCLUDE (account), account.iban AS account_iban,
        (generate_subscripts(account.transactions, 1) - 1)::INTEGER AS entry_pos,
        unnest(account.transactions) AS entry
    FROM reported_accounts
), typed AS (
    SELECT *,
        coalesce(nullif(entry.date, ''), entry.booking_date) AS day,
        CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day > '0001'
            THEN try_cast(day AS DATE) END AS booking_date,
        trim(entry.amount.amount, ' ') AS number,
        CASE WHEN regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(number AS DECIMAL(12, 2)) END AS amount,
        regexp_replace(rtrim(try_cast(number AS DECIMAL(28, 10))::VARCHAR, '0'), '\.$', '.0')
            AS id_text,
        entry.amount.currency AS currency,
        coalesce(entry.applicant_name, 'Unknown') AS counterpart,
        coalesce(entry.purpose, '') AS description
    FROM entries
)
SELECT *, md5(concat_ws('_', account_iban, booking_date, id_text, left(description, 50))) AS id,
    CASE WHEN account_iban IS NULL THEN 'missing_id'
         WHEN booking_date IS NULL THEN 'bad_date'
         WHEN amount IS NULL THEN 'bad_number' END AS reason
FROM typed
