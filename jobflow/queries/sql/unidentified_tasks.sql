-- uses: own_tasks
SELECT task_arn, cluster_arn,
    CASE
        WHEN task_arn IS NULL OR cluster_arn IS NULL THEN 'no_arn'
        WHEN created_at IS NULL THEN 'no_creation_time'
        WHEN coalesce(len(uuids), 0) = 0 THEN 'no_job_id'
        WHEN len(uuids) > 1 OR len(ids) > 2 THEN 'ambiguous_ids'
    END AS problem,
    count(*) AS listings
FROM own_tasks
WHERE problem IS NOT NULL
GROUP BY ALL
