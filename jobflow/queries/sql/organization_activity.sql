-- uses: stated_jobs
SELECT organization_id, slots_allowed, count(state) AS job_count,
    count(*) FILTER (state = 'RUNNING') AS running_jobs,
    count(*) FILTER (state = 'AVAILABLE') > 0 AS has_available
FROM stated_jobs
FULL JOIN organization_quota USING (organization_id)
GROUP BY ALL
