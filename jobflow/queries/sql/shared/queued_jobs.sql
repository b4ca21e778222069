-- The jobs that were ever AVAILABLE, with their first such time and their first submission.
SELECT s.job_id, j.organization_id, j.user_id,
    min(s.sent_at) FILTER (s.state = 'AVAILABLE') AS available_at,
    min(s.sent_at) FILTER (s.state = 'SUBMITTED') AS submitted_at
FROM jobs j
JOIN job_state s ON s.job_id = j.id
GROUP BY ALL
HAVING available_at IS NOT NULL
