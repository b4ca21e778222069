-- uses: log_steps
SELECT job_id, state, sent_at, step_number AS row_count
FROM log_steps
WHERE next_sent_at IS NULL
