-- uses: eligible_jobs
SELECT job_id, organization_id, user_id, payload_id, 'SUBMITTED' AS state, last_submitted
FROM eligible_jobs
WHERE queue_rank = 1
