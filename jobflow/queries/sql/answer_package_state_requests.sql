-- uses: inferred_packages
SELECT r.request_id,
    CASE WHEN q.slots_allowed IS NULL THEN 'no_organization' WHEN p.job_id IS NULL THEN 'no_job' ELSE 'ok' END
        AS status,
    p.job_id, p.package_state
FROM api_requests r
LEFT JOIN organization_quota q USING (organization_id)
LEFT JOIN inferred_packages p USING (organization_id, dataset_id, package_id)
WHERE r.operation = 'getPackageState'
