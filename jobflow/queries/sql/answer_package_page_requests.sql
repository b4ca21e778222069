-- uses: package_listings
WITH decoded AS (
    SELECT request_id, package_id, page_cursor, coalesce(page_size, 100)::BIGINT AS size,
        page_cursor || if(page_cursor LIKE '%=', '', repeat('=', (4 - length(page_cursor) % 4) % 4)) AS padded,
        regexp_extract(
            TRY(decode(from_base64(padded))),
            '^job:([0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}):([0-9]+)$',
            ['id', 'millis']
        ) AS target
    FROM api_requests
    WHERE operation = 'getPackageJobs'
), asked AS (
    SELECT *, TRY_CAST(target.millis AS BIGINT) AS start_millis,
        if(size < 0 OR (page_cursor IS NOT NULL AND start_millis IS NULL), 'bad_request', 'ok') AS status
    FROM decoded
), items AS (
    SELECT a.request_id, a.size, l.*, row_number() OVER (PARTITION BY a.request_id ORDER BY l.place) AS item_number
    FROM asked a
    JOIN package_listings l USING (package_id)
    WHERE a.status = 'ok'
        AND (a.page_cursor IS NULL OR (l.created_millis, l.job_id) >= (a.start_millis, lower(a.target.id)))
)
SELECT a.request_id, coalesce(i.item_number, 0)::INTEGER AS item_number, a.status, i.job_id, i.state,
    n.own_cursor AS next_cursor
FROM asked a
LEFT JOIN (SELECT * FROM items WHERE item_number <= size) i USING (request_id)
LEFT JOIN (SELECT * FROM items WHERE item_number = size + 1) n USING (request_id)
