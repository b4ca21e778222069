-- uses: stated_jobs, own_tasks, parsed_payloads, log_steps
WITH submissions AS (
    SELECT job_id, min(sent_at) AS submission
    FROM log_steps s
    WHERE NOT EXISTS (FROM log_steps b WHERE b.job_id = s.job_id AND b.step_number >= s.step_number AND b.state <> 'SUBMITTED')
    GROUP BY job_id
), unlaunched AS (
    SELECT job_id, payload_id, submission, coalesce(valid AND payload_type <> 'Upload', false) AS runnable
    FROM stated_jobs j
    JOIN submissions USING (job_id)
    LEFT JOIN parsed_payloads USING (payload_id)
    WHERE NOT completed
        AND NOT (state_sent_at > submission AND task_id.task_arn IS NOT NULL AND task_id.cluster_arn IS NOT NULL)
        AND NOT EXISTS (
            FROM own_tasks t WHERE t.job_id = j.job_id AND desired_status = 'RUNNING' AND task_arn IS NOT NULL
        )
), waiting AS (
    SELECT *, if(runnable, row_number() OVER (PARTITION BY runnable ORDER BY submission, job_id), NULL) AS launch_number
    FROM unlaunched
), clusters AS (
    SELECT cluster_arn, count(DISTINCT task_arn) FILTER (desired_status = 'RUNNING') AS running_tasks
    FROM tasks
    WHERE cluster_arn IS NOT NULL
    GROUP BY cluster_arn
), places AS (
    SELECT cluster_arn, row_number() OVER (ORDER BY tasks_before, cluster_arn) AS launch_number
    FROM clusters
    JOIN range(70) AS loads(tasks_before) ON tasks_before >= running_tasks
)
SELECT job_id, launch_number, cluster_arn, payload_id,
    if(runnable, 's3://example-etl/jobs/' || job_id || '/manifest.json', NULL) AS manifest_uri,
    CASE WHEN NOT runnable THEN 'no_manifest' WHEN cluster_arn IS NULL THEN 'no_room' ELSE 'requested' END AS outcome
FROM waiting
LEFT JOIN places USING (launch_number)
