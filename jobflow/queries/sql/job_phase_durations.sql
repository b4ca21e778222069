WITH milestones AS (
    SELECT s.job_id, j.organization_id, epoch_us(min(sent_at)) AS began,
        epoch_us(min(sent_at) FILTER (state = 'AVAILABLE')) AS available,
        epoch_us(min(sent_at) FILTER (state = 'SUBMITTED')) AS submitted,
        epoch_us(min(sent_at) FILTER (state = 'RUNNING')) AS running,
        epoch_us(min(sent_at) FILTER (state IN ('NOT_PROCESSING', 'SUCCEEDED', 'FAILED', 'LOST', 'CANCELLED'))) AS ended
    FROM job_state s
    JOIN jobs j ON j.id = s.job_id
    GROUP BY ALL
)
SELECT job_id, organization_id,
    CASE WHEN submitted >= available THEN (submitted - available) / 1e6 END AS wait_seconds,
    CASE WHEN running >= submitted THEN (running - submitted) / 1e6 END AS startup_seconds,
    CASE WHEN ended >= running THEN (ended - running) / 1e6 END AS run_seconds,
    (ended - began) / 1e6 AS total_seconds
FROM milestones
