-- uses: stated_jobs, parsed_payloads
WITH described AS (
    SELECT state, payload_type, if(json_type(doc, '$.fileType') = 'VARCHAR', doc ->> 'fileType', '(none)') AS file_type
    FROM stated_jobs
    JOIN parsed_payloads USING (payload_id)
    WHERE valid AND state IS NOT NULL
)
SELECT (2 - grouping(payload_type) - grouping(file_type))::INTEGER AS detail_level, payload_type, file_type,
    count(*) AS job_count,
    count(*) FILTER (state IN ('SUCCEEDED', 'NOT_PROCESSING')) AS succeeded,
    count(*) FILTER (state IN ('FAILED', 'LOST')) AS failed,
    count(*) FILTER (state = 'CANCELLED') AS cancelled,
    failed / nullif(succeeded + failed, 0) AS failure_rate
FROM described
GROUP BY ROLLUP (payload_type, file_type)
