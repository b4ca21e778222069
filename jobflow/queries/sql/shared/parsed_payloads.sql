-- Payloads with the fields of their JSON.
SELECT id AS payload_id, payload, doc, p.package_id AS stored_package_id,
    CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN doc ->> 'type' END AS payload_type,
    TRY_CAST(regexp_extract(doc ->> 'packageId', '^-?[0-9]+$') AS BIGINT) AS json_package_id,
    TRY_CAST(regexp_extract(doc ->> 'datasetId', '^-?[0-9]+$') AS BIGINT) AS dataset_id,
    TRY_CAST(regexp_extract(doc ->> 'userId', '^-?[0-9]+$') AS BIGINT) AS json_user_id,
    coalesce(payload_type IN ('Upload', 'Workflow', 'Export', 'Append'), false)
        AND json_package_id IS NOT NULL AND dataset_id IS NOT NULL AND json_user_id IS NOT NULL AS valid
FROM (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM payloads) p
