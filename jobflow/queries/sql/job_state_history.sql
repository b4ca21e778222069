-- uses: log_steps
SELECT s.id AS state_id, s.job_id, j.organization_id, j.completed, s.step_number, s.state,
    s.sent_at AS valid_from, s.next_sent_at AS valid_to
FROM log_steps s
JOIN jobs j ON j.id = s.job_id
