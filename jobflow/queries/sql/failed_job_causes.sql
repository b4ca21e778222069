-- uses: stated_jobs, parsed_lines
SELECT j.job_id, j.state, j.state_sent_at AS failed_at, count(e.ts) OVER (PARTITION BY j.job_id) AS error_lines,
    e.ts AS error_at, e.doc ->> 'message' AS message, e.throwable_class
FROM stated_jobs j
LEFT JOIN (SELECT DISTINCT * FROM parsed_lines WHERE (doc ->> 'logLevel') = 'ERROR') e
    ON e.job_id = j.job_id AND e.ts BETWEEN j.state_sent_at - INTERVAL 1 HOUR AND j.state_sent_at
WHERE j.state IN ('FAILED', 'LOST')
QUALIFY row_number() OVER (PARTITION BY j.job_id ORDER BY e.ts DESC, e.line DESC) = 1
