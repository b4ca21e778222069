-- uses: parsed_requests, stated_jobs, parsed_payloads
WITH judged AS (
    SELECT r.request_id, r.received_at, r.job_uuid, (r.doc ->> 'isSuccess') = 'true' AS succeeded,
        CASE
            WHEN r.organization_id IS NULL OR json_type(r.doc, '$.isSuccess') IS DISTINCT FROM 'BOOLEAN'
                THEN 'bad_request'
            WHEN r.job_uuid IS NULL THEN 'bad_id'
            WHEN j.state IS NULL OR p.payload_id IS NULL THEN 'not_found'
            WHEN j.state IN ('NOT_PROCESSING', 'SUCCEEDED', 'FAILED', 'LOST') THEN 'ignored'
            WHEN j.state <> 'UPLOADING' THEN 'bad_state'
            WHEN NOT p.valid OR p.payload_type <> 'Upload' THEN 'bad_payload'
            ELSE 'completed'
        END AS if_first,
        k.package_id IS NULL AS gone
    FROM parsed_requests r
    LEFT JOIN stated_jobs j ON j.job_id = r.job_uuid
    LEFT JOIN parsed_payloads p ON p.payload_id = j.payload_id
    LEFT JOIN packages k ON k.package_id = p.json_package_id
        AND k.organization_id = if((r.doc ->> 'isSuccess') = 'true', j.organization_id, r.organization_id)
    WHERE r.operation = 'completeUpload'
), in_turn AS (
    SELECT *,
        CASE
            WHEN if_first <> 'completed' OR row_number() OVER arrival = 1 THEN if_first
            WHEN first(gone) OVER arrival THEN 'bad_state'
            ELSE 'ignored'
        END AS outcome
    FROM judged
    WINDOW arrival AS (PARTITION BY job_uuid, if_first ORDER BY received_at, request_id)
)
SELECT request_id, CASE WHEN outcome <> 'bad_request' THEN job_uuid END AS job_id, outcome,
    CASE WHEN outcome = 'completed' THEN if(gone, 'CANCELLED', if(succeeded, 'NOT_PROCESSING', 'FAILED')) END
        AS new_state,
    CASE WHEN outcome = 'completed' AND NOT gone THEN if(succeeded, 'UPLOAD_COMPLETE', 'UPLOAD_FAILED') END
        AS package_action
FROM in_turn
