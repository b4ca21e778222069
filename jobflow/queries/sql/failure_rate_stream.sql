WITH endings AS (
    SELECT DISTINCT j.organization_id, s.job_id, s.state, s.sent_at
    FROM job_state s
    JOIN jobs j ON j.id = s.job_id
    WHERE s.state IN ('NOT_PROCESSING', 'SUCCEEDED', 'FAILED', 'LOST')
), windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, sent_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM endings
)
SELECT organization_id, window_start, count(*) AS endings, count(*) FILTER (state IN ('FAILED', 'LOST')) AS failures,
    failures / count(*) AS failure_rate
FROM windowed
GROUP BY organization_id, window_start
HAVING failures > 0
