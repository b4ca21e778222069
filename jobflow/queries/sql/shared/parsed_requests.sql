-- Requests with their job id in lower case if it is a UUID, and their body read as a payload.
SELECT *,
    CASE WHEN regexp_full_match(job_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
        THEN lower(job_id) END AS job_uuid,
    doc ->> 'type' AS payload_type,
    TRY_CAST(regexp_extract(doc ->> 'userId', '^-?[0-9]+$') AS BIGINT) AS user_id,
    coalesce(payload_type IN ('Upload', 'Workflow', 'Export', 'Append'), false) AND user_id IS NOT NULL
        AND TRY_CAST(regexp_extract(doc ->> 'packageId', '^-?[0-9]+$') AS BIGINT) IS NOT NULL
        AND TRY_CAST(regexp_extract(doc ->> 'datasetId', '^-?[0-9]+$') AS BIGINT) IS NOT NULL AS valid
FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM api_requests)
