-- This service's tasks with the ids in their environment.
SELECT *,
    [lower(e.value) FOR e IN entries IF e.name IN ('IMPORT_ID', 'PAYLOAD_ID')] AS ids,
    [i FOR i IN ids IF regexp_full_match(i, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')] AS uuids,
    nullif(regexp_extract(
        [lower(e.value) FOR e IN entries IF e.name = 'IMPORT_ID'][1], '^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$'
    ), '') AS job_id,
    created_at < TIMESTAMP '2025-02-28 12:00:00' AND task_arn IS NOT NULL AND cluster_arn IS NOT NULL AS watched
FROM (SELECT *, flatten([c.environment FOR c IN overrides.container_overrides]) AS entries FROM tasks)
WHERE started_by = 'scheduler'
