-- The jobs listed for each package, with their place and their cursor.
-- uses: stated_jobs
SELECT p.package_id, j.job_id, j.state,
    epoch_ms(date_trunc('millisecond', j.created_at)) AS created_millis,
    row_number() OVER (PARTITION BY p.package_id ORDER BY date_trunc('millisecond', j.created_at), j.job_id) AS place,
    to_base64(encode('job:' || j.job_id || ':' || created_millis)) AS own_cursor
FROM stated_jobs j
JOIN payloads p ON p.id = j.payload_id
WHERE p.package_id IS NOT NULL AND j.created_at IS NOT NULL AND j.state IS NOT NULL
