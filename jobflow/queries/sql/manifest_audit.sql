-- uses: readable_manifests, parsed_payloads
SELECT uri, j.id AS job_id,
    CASE
        WHEN stored.body IS NULL THEN 'missing'
        WHEN j.id IS NULL THEN 'orphan'
        WHEN m.job_id IS NULL THEN 'unreadable'
        WHEN m.job_id <> j.id THEN 'wrong_job'
        WHEN m.organization_id <> j.organization_id THEN 'wrong_organization'
        WHEN p.valid IS NOT TRUE THEN 'no_payload'
        WHEN (m.payload_type, m.package_id, m.dataset_id, m.user_id)
            <> (p.payload_type, p.json_package_id, p.dataset_id, p.json_user_id) THEN 'wrong_content'
    END AS finding
FROM (SELECT *, 's3://example-etl/jobs/' || id || '/manifest.json' AS uri FROM jobs) j
FULL JOIN manifests stored USING (uri)
LEFT JOIN readable_manifests m USING (uri)
LEFT JOIN parsed_payloads p USING (payload_id)
WHERE finding IS NOT NULL
    AND (stored.body IS NOT NULL OR j.id IN (SELECT job_id FROM job_state WHERE state = 'SUBMITTED'))
