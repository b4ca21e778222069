-- uses: stated_jobs, log_steps
SELECT j.job_id, j.organization_id, j.state, min(s.sent_at) AS in_motion_since
FROM stated_jobs j
JOIN log_steps s USING (job_id)
WHERE j.in_motion AND NOT EXISTS (
    SELECT 1 FROM log_steps later
    WHERE later.job_id = s.job_id AND later.step_number >= s.step_number
        AND later.state NOT IN ('SUBMITTED', 'SENT', 'PENDING', 'RUNNING')
)
GROUP BY ALL
