SELECT DISTINCT s.job_id, s.state, s.sent_at, j.organization_id, j.user_id, s.state <> 'FAILED' AS success
FROM job_state s
JOIN jobs j ON j.id = s.job_id
WHERE s.state IN ('SUCCEEDED', 'NOT_PROCESSING', 'FAILED')
