-- uses: exchange_pages
WITH RECURSIVE counting AS (
    SELECT poll_id, request_cursor, nullif(body ->> '$.meta.next_cursor', '') AS next_cursor,
        len(data) AS elements
    FROM exchange_pages
    WHERE kind = 'trade' AND data IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY poll_id, request_cursor ORDER BY fetched_at, page_id
    ) = 1
), walk AS (
    SELECT * FROM counting WHERE request_cursor IS NULL
    UNION
    SELECT c.*
    FROM walk w JOIN counting c ON c.poll_id = w.poll_id AND c.request_cursor = w.next_cursor
), walked AS (
    SELECT w.poll_id, count(*) AS pages, sum(w.elements) AS elements,
        bool_or(w.next_cursor IS NULL) AS ends,
        max(w.next_cursor) FILTER (c.poll_id IS NULL) AS resume_cursor
    FROM walk w LEFT JOIN counting c ON c.poll_id = w.poll_id AND c.request_cursor = w.next_cursor
    GROUP BY ALL
)
SELECT poll_id,
    CASE WHEN ends THEN 'complete'
         WHEN pages IS NULL OR resume_cursor IS NOT NULL THEN 'broken'
         ELSE 'loop' END AS outcome,
    coalesce(pages, 0) AS pages_reached,
    coalesce(elements, 0)::BIGINT AS elements_reached,
    (SELECT count(*) FROM counting c WHERE c.poll_id = p.poll_id) - pages_reached
        AS pages_unreached,
    resume_cursor
FROM (SELECT DISTINCT poll_id FROM crypto_trade_pages) p LEFT JOIN walked USING (poll_id)
