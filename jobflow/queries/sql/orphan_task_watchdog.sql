-- uses: own_tasks, stated_jobs
SELECT task_arn, cluster_arn, uuids[1] AS job_id,
    min(list_min([TRY_CAST(regexp_extract(i, '^-?[0-9]+$') AS BIGINT) FOR i IN ids])) AS payload_id,
    if(count(*) FILTER (desired_status = 'STOPPED') > 0, 'stop', 'left_running') AS outcome
FROM own_tasks
WHERE watched AND len(ids) <= 2 AND len(uuids) = 1
    AND uuids[1] NOT IN (SELECT job_id FROM stated_jobs WHERE state IS NOT NULL)
GROUP BY task_arn, cluster_arn, uuids[1]
