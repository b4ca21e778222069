-- Counts the periods that cover each instant at which one starts or ends.
-- uses: motion_periods
WITH periods AS (
    SELECT m.*, p.package_id FROM motion_periods m JOIN payloads p ON p.id = m.payload_id
), instants AS (
    SELECT *, lead(since) OVER (PARTITION BY organization_id, package_id ORDER BY since) AS until
    FROM (SELECT DISTINCT organization_id, package_id, unnest([started_at, ended_at]) AS since FROM periods)
), levels AS (
    SELECT i.*, count(DISTINCT p.job_id) AS moving
    FROM instants i
    JOIN periods p USING (organization_id, package_id)
    WHERE p.started_at <= i.since AND i.since < p.ended_at
    GROUP BY ALL
)
SELECT organization_id, package_id, min(since) AS first_overlap_at, max(moving) AS peak_jobs,
    sum(date_diff('microsecond', since, until)) / 1e6 AS overlap_seconds
FROM levels
WHERE moving > 1
GROUP BY ALL
