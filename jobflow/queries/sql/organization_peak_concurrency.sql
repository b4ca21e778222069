-- Counts the periods that cover each instant at which one starts or ends.
-- uses: motion_periods
WITH instants AS (
    SELECT organization_id, since, lead(since) OVER (PARTITION BY organization_id ORDER BY since) AS until
    FROM (SELECT DISTINCT organization_id, unnest([started_at, ended_at]) AS since FROM motion_periods)
), levels AS (
    SELECT i.*, count(*) AS moving
    FROM instants i
    JOIN motion_periods p ON p.organization_id = i.organization_id AND p.started_at <= i.since AND i.since < p.ended_at
    GROUP BY ALL
)
SELECT organization_id, max(moving) AS peak_jobs, first(since ORDER BY moving DESC, since) AS peak_at, slots_allowed,
    sum((moving > slots_allowed)::INTEGER * date_diff('microsecond', since, until)) / 1e6 AS seconds_over_quota
FROM levels
LEFT JOIN organization_quota USING (organization_id)
GROUP BY ALL
