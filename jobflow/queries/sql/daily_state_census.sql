-- uses: log_steps
SELECT (midnight - INTERVAL 1 DAY)::DATE AS report_day, j.organization_id, s.state, count(*) AS job_count
FROM log_steps s
JOIN jobs j ON j.id = s.job_id
JOIN generate_series(TIMESTAMP '2025-02-02', TIMESTAMP '2025-03-01', INTERVAL 1 DAY) days (midnight)
    ON s.sent_at < midnight AND midnight <= coalesce(s.next_sent_at, TIMESTAMP '2025-03-01')
WHERE s.state IN ('UPLOADING', 'AVAILABLE', 'SUBMITTED', 'SENT', 'PENDING', 'RUNNING')
GROUP BY ALL
