-- The readable manifests: stored ones by their uri, queued ones by their message id.
SELECT uri, message_id,
    doc ->> 'type' AS manifest_type,
    lower(doc ->> 'importId') AS job_id,
    TRY_CAST(regexp_extract(doc ->> 'organizationId', '^-?[0-9]+$') AS BIGINT) AS organization_id,
    doc ->> '$.content.type' AS payload_type,
    TRY_CAST(regexp_extract(doc ->> '$.content.packageId', '^-?[0-9]+$') AS BIGINT) AS package_id,
    TRY_CAST(regexp_extract(doc ->> '$.content.datasetId', '^-?[0-9]+$') AS BIGINT) AS dataset_id,
    TRY_CAST(regexp_extract(doc ->> '$.content.userId', '^-?[0-9]+$') AS BIGINT) AS user_id
FROM (
    SELECT uri, NULL AS message_id, TRY_CAST(body AS JSON) AS doc FROM manifests
    UNION ALL
    SELECT NULL, message_id, TRY_CAST(body AS JSON) FROM upload_queue
)
WHERE manifest_type IN ('Upload', 'Workflow', 'Export', 'Append')
    AND payload_type IN ('Upload', 'Workflow', 'Export', 'Append')
    AND regexp_full_match(job_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
    AND organization_id IS NOT NULL AND package_id IS NOT NULL AND dataset_id IS NOT NULL AND user_id IS NOT NULL
