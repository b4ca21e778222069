-- uses: counted_jobs
WITH active AS (
    SELECT *, count(*) OVER (PARTITION BY organization_id, package_id) AS package_jobs
    FROM counted_jobs
    WHERE in_motion OR state = 'AVAILABLE'
), backlogs AS (
    SELECT organization_id, slots_allowed, count(*) FILTER (NOT in_motion) AS waiting_jobs,
        CASE WHEN slots_allowed > 0 THEN ceil(count(*) / slots_allowed)::BIGINT END AS by_quota,
        max(package_jobs) FILTER (NOT in_motion) AS by_package
    FROM active
    GROUP BY organization_id, slots_allowed
    HAVING waiting_jobs > 0
), holds AS (
    SELECT j.organization_id,
        epoch_us(min(sent_at) FILTER (state IN ('NOT_PROCESSING', 'SUCCEEDED', 'FAILED', 'LOST', 'CANCELLED')))
            - epoch_us(min(sent_at) FILTER (state = 'SUBMITTED')) AS micros
    FROM job_state s
    JOIN jobs j ON j.id = s.job_id
    GROUP BY j.organization_id, j.id
), means AS (
    SELECT organization_id, avg(micros) / 1e6 AS mean_slot_seconds FROM holds WHERE micros >= 0 GROUP BY ALL
)
SELECT organization_id, waiting_jobs,
    if(by_package >= by_quota, 'package', 'quota') AS limited_by,
    CASE WHEN slots_allowed > 0 THEN greatest(by_quota, by_package) END AS waves,
    mean_slot_seconds,
    waves * mean_slot_seconds AS drain_seconds
FROM backlogs
LEFT JOIN means USING (organization_id)
