-- uses: counted_jobs
SELECT organization_id, package_id, package_load AS in_motion_jobs,
    count(*) FILTER (state = 'AVAILABLE') AS waiting_jobs
FROM counted_jobs
WHERE package_load > 0
GROUP BY ALL
