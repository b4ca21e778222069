SELECT cluster_arn,
    count(DISTINCT task_arn) FILTER (desired_status = 'RUNNING') AS running_tasks,
    count(DISTINCT task_arn) FILTER (desired_status = 'RUNNING' AND started_by = 'scheduler') AS own_tasks,
    greatest(70 - running_tasks, 0) AS spare_tasks
FROM tasks
WHERE cluster_arn IS NOT NULL
GROUP BY cluster_arn
