-- uses: parsed_requests, usable_creations, stated_jobs
WITH standing AS (
    SELECT job_id, organization_id, user_id, state, NULL AS creator FROM stated_jobs
    UNION ALL
    SELECT job_uuid, organization_id, user_id, if(payload_type = 'Upload', 'UPLOADING', 'AVAILABLE'), request_id
    FROM usable_creations
    WHERE attempt = 1 AND job_uuid NOT IN (SELECT id FROM jobs)
)
SELECT r.request_id,
    CASE
        WHEN r.organization_id IS NULL OR NOT r.valid THEN 'bad_request'
        WHEN r.job_uuid IS NULL THEN 'bad_id'
        WHEN s.creator = r.request_id THEN 'created'
        ELSE 'accepted'
    END AS outcome,
    s.job_id, s.organization_id, s.user_id, s.state,
    CASE WHEN outcome = 'created' THEN if(r.payload_type = 'Upload', 'upload_queue', 'scheduler') END AS route
FROM parsed_requests r
LEFT JOIN usable_creations u USING (request_id)
LEFT JOIN standing s ON s.job_id = u.job_uuid
WHERE r.operation = 'create'
