-- The jobs that the scheduler counts, with the load of their organization and of their package.
-- uses: stated_jobs
SELECT j.*, p.package_id, q.slots_allowed,
    count(*) FILTER (j.in_motion) OVER (PARTITION BY j.organization_id) AS organization_load,
    count(*) FILTER (j.in_motion) OVER (PARTITION BY j.organization_id, p.package_id) AS package_load
FROM stated_jobs j
JOIN payloads p ON p.id = j.payload_id
JOIN organization_quota q USING (organization_id)
WHERE NOT j.completed AND j.user_id IS NOT NULL AND j.state IS NOT NULL
