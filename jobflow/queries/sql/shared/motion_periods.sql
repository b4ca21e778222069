-- The periods before March 2025 in which a job was in motion.
-- uses: log_steps
SELECT s.job_id, j.organization_id, j.payload_id, s.sent_at AS started_at,
    least(s.next_sent_at, TIMESTAMP '2025-03-01') AS ended_at
FROM log_steps s
JOIN jobs j ON j.id = s.job_id
WHERE s.state IN ('SUBMITTED', 'SENT', 'PENDING', 'RUNNING') AND started_at < ended_at
