-- All jobs with their current state, which is null without state rows.
-- uses: log_steps
SELECT j.* RENAME (id AS job_id), s.state, s.sent_at AS state_sent_at,
    s.state IN ('SUBMITTED', 'SENT', 'PENDING', 'RUNNING') AS in_motion
FROM jobs j
LEFT JOIN log_steps s ON s.job_id = j.id AND s.next_sent_at IS NULL
