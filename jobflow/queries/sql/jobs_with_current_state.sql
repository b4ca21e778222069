-- uses: stated_jobs
SELECT job_id, organization_id, user_id, payload_id, completed,
    CASE WHEN task_id.cluster_arn IS NOT NULL THEN task_id.task_arn END AS task_arn,
    CASE WHEN task_id.task_arn IS NOT NULL THEN task_id.cluster_arn END AS cluster_arn,
    state, state_sent_at
FROM stated_jobs
WHERE state IS NOT NULL
