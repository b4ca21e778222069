-- uses: parsed_requests, stated_jobs
SELECT r.request_id,
    CASE
        WHEN r.job_uuid IS NULL THEN 'bad_id'
        WHEN q.organization_id IS NULL THEN 'no_organization'
        WHEN j.job_id IS NULL THEN 'no_job'
        ELSE 'ok'
    END AS status,
    j.job_id, j.organization_id, j.user_id, j.payload_id, j.state, j.created_at, j.updated_at
FROM parsed_requests r
LEFT JOIN organization_quota q ON q.organization_id = r.organization_id
LEFT JOIN stated_jobs j
    ON j.job_id = CASE WHEN q.organization_id IS NOT NULL THEN r.job_uuid END AND j.state IS NOT NULL
WHERE r.operation = 'getJob'
