-- uses: stated_jobs, counted_jobs
SELECT j.job_id, j.organization_id, j.state_sent_at AS available_at,
    CASE
        WHEN j.completed THEN 'completed'
        WHEN j.user_id IS NULL THEN 'no_user'
        WHEN j.payload_id NOT IN (SELECT id FROM payloads) THEN 'no_payload'
        WHEN c.job_id IS NULL THEN 'no_quota'
        WHEN c.organization_load >= c.slots_allowed THEN 'quota_full'
        WHEN c.package_load > 0 THEN 'package_busy'
        ELSE 'eligible'
    END AS reason
FROM stated_jobs j
LEFT JOIN counted_jobs c ON c.job_id = j.job_id
WHERE j.state = 'AVAILABLE'
