-- uses: usable_creations
WITH spaced AS (
    SELECT *, received_at - lag(received_at) OVER (PARTITION BY organization_id, user_id ORDER BY received_at) AS gap
    FROM usable_creations
), numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 10 MINUTES) OVER (PARTITION BY organization_id, user_id ORDER BY received_at)
            AS burst
    FROM spaced
)
SELECT organization_id, user_id, min(received_at) AS started_at, max(received_at) AS ended_at,
    count(*) AS request_count, count(DISTINCT job_uuid) AS job_count
FROM numbered
GROUP BY organization_id, user_id, burst
