-- uses: parsed_payloads, announced_states
WITH deciding AS (
    SELECT j.organization_id, p.json_package_id AS package_id, p.payload_type, s.job_id, s.state
    FROM jobs j
    JOIN parsed_payloads p USING (payload_id)
    JOIN job_state s ON s.job_id = j.id
    WHERE p.valid AND p.payload_type <> 'Append'
    QUALIFY row_number() OVER (
        PARTITION BY j.organization_id, p.json_package_id
        ORDER BY s.sent_at DESC, s.created_at DESC NULLS LAST, s.id DESC
    ) = 1
)
SELECT organization_id, package_id, k.state AS register_state,
    if(d.state = 'FAILED' AND d.payload_type = 'Upload', 'UPLOAD_FAILED', a.package_state) AS expected_state, d.job_id
FROM packages k
JOIN deciding d USING (organization_id, package_id)
JOIN announced_states a ON a.state = d.state
WHERE register_state IS DISTINCT FROM expected_state
