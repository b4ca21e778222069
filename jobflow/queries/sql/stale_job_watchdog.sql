-- uses: stated_jobs, own_tasks, parsed_payloads
WITH judged AS (
    SELECT j.job_id, j.organization_id, j.payload_id, min(t.task_arn) AS least_task,
        CASE
            WHEN count(t.task_arn) = 0 THEN 'LOST'
            WHEN count(*) FILTER (t.desired_status = 'STOPPED') = count(*) THEN 'FAILED'
        END AS new_state
    FROM stated_jobs j
    LEFT JOIN own_tasks t ON t.job_id = j.job_id AND t.watched
    WHERE j.state = 'RUNNING' AND j.submitted_at <= TIMESTAMP '2025-02-28 12:00:00'
    GROUP BY ALL
)
SELECT j.job_id, j.organization_id, j.new_state, CASE WHEN j.new_state = 'FAILED' THEN j.least_task END AS task_arn,
    CASE WHEN j.new_state IS NOT NULL AND k.package_id IS NOT NULL THEN 'PROCESSING_FAILED' END AS package_state
FROM judged j
LEFT JOIN parsed_payloads p ON p.payload_id = j.payload_id AND p.valid AND p.payload_type <> 'Append'
LEFT JOIN packages k ON k.organization_id = j.organization_id AND k.package_id = p.json_package_id
