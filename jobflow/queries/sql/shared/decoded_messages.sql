-- Deliveries with their first problem, and what they report if there is none.
WITH parsed AS (
    SELECT receipt, received_at, TRY_CAST(body AS JSON) AS doc FROM status_messages
), fields AS (
    SELECT *,
        doc -> '$.detail.overrides.containerOverrides[0].environment[*]' AS entries,
        [e ->> 'value' FOR e IN entries IF (e ->> 'name') = 'IMPORT_ID'][-1] AS import_id,
        [e ->> 'value' FOR e IN entries IF (e ->> 'name') = 'PARAMS_FILE'][-1] AS params_file,
        doc ->> '$.detail.containers[0].lastStatus' AS last_status,
        regexp_extract(
            doc ->> '$.detail.updatedAt',
            '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d)(:[0-5]\d(?:\.\d{1,9})?)?(Z|[+-](?:0\d|1[0-7]):[0-5]\d|[+-]18:00)$',
            ['minute', 'seconds', 'zone']
        ) AS written
    FROM parsed
)
SELECT receipt, received_at, params_file,
    lower(import_id) AS job_id,
    doc ->> '$.detail.taskArn' AS task_arn,
    doc ->> '$.detail.clusterArn' AS cluster_arn,
    TRY_CAST(written.minute || coalesce(nullif(written.seconds[:10], ''), ':00') || written.zone AS TIMESTAMPTZ)
        AT TIME ZONE 'UTC' AS sent_at,
    CASE
        WHEN last_status IN ('PENDING', 'RUNNING') THEN last_status
        WHEN regexp_full_match(doc ->> '$.detail.containers[0].exitCode', '-?0+') THEN 'SUCCEEDED'
        ELSE 'FAILED'
    END AS state,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN json_type(doc, '$.detail.taskArn') IS DISTINCT FROM 'VARCHAR'
            OR json_type(doc, '$.detail.clusterArn') IS DISTINCT FROM 'VARCHAR' THEN 'no_task'
        WHEN import_id IS NULL OR params_file IS NULL
            OR len([e FOR e IN entries IF (e ->> 'name') IS NULL OR (e ->> 'value') IS NULL]) > 0
            THEN 'bad_environment'
        WHEN NOT regexp_full_match(job_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') THEN 'bad_id'
        WHEN NOT regexp_full_match(params_file, '([^%]|%[0-9a-fA-F]{2})*') THEN 'bad_uri'
        WHEN sent_at IS NULL THEN 'bad_time'
    END AS problem
FROM fields
