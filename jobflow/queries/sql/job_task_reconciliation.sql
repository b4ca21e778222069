-- uses: stated_jobs, own_tasks
WITH live AS (
    SELECT job_id, count(DISTINCT task_arn) AS tasks, min(task_arn) AS task_arn
    FROM own_tasks
    WHERE desired_status = 'RUNNING' AND task_arn IS NOT NULL AND job_id IS NOT NULL
    GROUP BY job_id
)
SELECT job_id, j.state, coalesce(l.tasks, 0) AS live_tasks,
    CASE
        WHEN j.state IS NULL THEN 'unknown_job'
        WHEN NOT j.in_motion THEN 'not_in_motion'
        WHEN l.tasks IS NULL THEN 'no_task'
        WHEN l.tasks > 1 THEN 'several_tasks'
        WHEN j.task_id.task_arn IS DISTINCT FROM l.task_arn THEN 'other_task'
        ELSE 'matched'
    END AS finding
FROM stated_jobs j
FULL JOIN live l USING (job_id)
WHERE j.in_motion OR l.tasks IS NOT NULL
