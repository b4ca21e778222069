-- uses: stated_jobs
SELECT organization_id, count(*) FILTER (in_motion) AS in_motion_jobs,
    count(*) FILTER (state = 'AVAILABLE') AS waiting_jobs, in_motion_jobs >= slots_allowed AS at_quota
FROM stated_jobs
LEFT JOIN organization_quota USING (organization_id)
WHERE state IS NOT NULL
GROUP BY organization_id, slots_allowed
