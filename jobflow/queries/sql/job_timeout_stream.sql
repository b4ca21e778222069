-- uses: log_steps
SELECT job_id, sent_at, state,
    sent_at + CASE state WHEN 'UPLOADING' THEN INTERVAL 30 MINUTES WHEN 'RUNNING' THEN INTERVAL 12 HOURS END
        AS deadline,
    next_state
FROM log_steps
WHERE deadline <= TIMESTAMP '2025-03-01' AND (next_sent_at IS NULL OR next_sent_at > deadline)
