-- Each package with the job whose state row was stored last, appends aside.
-- uses: stated_jobs, parsed_payloads
SELECT j.organization_id, p.dataset_id, p.stored_package_id AS package_id, j.job_id, j.state,
    CASE
        WHEN j.state = 'NOT_PROCESSING' THEN 'UPLOADED'
        WHEN j.state = 'SUCCEEDED' THEN 'READY'
        WHEN j.state IN ('FAILED', 'LOST') THEN 'PROCESSING_FAILED'
        ELSE 'UNAVAILABLE'
    END AS package_state
FROM stated_jobs j
JOIN job_state s USING (job_id)
JOIN parsed_payloads p USING (payload_id)
JOIN organization_quota USING (organization_id)
WHERE p.stored_package_id IS NOT NULL AND p.dataset_id IS NOT NULL AND (p.doc ->> 'channels') IS NULL
QUALIFY row_number() OVER (
    PARTITION BY j.organization_id, p.dataset_id, p.stored_package_id ORDER BY s.created_at DESC NULLS FIRST, s.id DESC
) = 1
