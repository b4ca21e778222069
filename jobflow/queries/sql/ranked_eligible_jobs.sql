-- uses: eligible_jobs
SELECT job_id, queue_rank, organization_id, user_id, last_submitted, used_share, state_sent_at AS available_at
FROM eligible_jobs
