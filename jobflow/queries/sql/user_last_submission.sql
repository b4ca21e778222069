SELECT j.organization_id, j.user_id, max(coalesce(j.submitted_at, TIMESTAMP '1900-01-01')) AS stored_at,
    max(s.sent_at) AS logged_at
FROM jobs j
LEFT JOIN job_state s ON s.job_id = j.id AND s.state = 'SUBMITTED'
WHERE j.user_id IS NOT NULL
GROUP BY ALL
