-- uses: stated_jobs
WITH judged AS (
    SELECT DISTINCT event_id, job_id, sent_at,
        CASE
            WHEN kind IN ('Successful', 'LostTask') THEN state
            WHEN kind = 'TaskCreationFailed' THEN 'FAILED'
            WHEN kind = 'FailedLostTask' THEN 'LOST'
        END AS new_state,
        CASE WHEN kind = 'Successful' AND task_id.cluster_arn IS NOT NULL THEN task_id.task_arn END AS task_arn,
        new_state IN ('NOT_PROCESSING', 'SUCCEEDED', 'FAILED', 'LOST') AS terminal,
        coalesce(
            terminal OR new_state IN ('UPLOADING', 'AVAILABLE', 'SUBMITTED', 'CANCELLED')
                OR (new_state IN ('SENT', 'PENDING', 'RUNNING') AND task_arn IS NOT NULL),
            false
        ) AS applied
    FROM job_events
), per_job AS (
    SELECT job_id, count(*) FILTER (applied) AS applied_events, count(*) FILTER (NOT applied) AS rejected_events,
        bool_or(terminal) FILTER (applied) AS completes,
        last(task_arn ORDER BY event_id) FILTER (applied AND task_arn IS NOT NULL) AS task_arn,
        last(new_state ORDER BY sent_at, event_id) FILTER (applied) AS state,
        max(sent_at) FILTER (applied) AS sent_at
    FROM judged
    GROUP BY job_id
)
SELECT job_id,
    CASE WHEN j.state IS NULL OR e.sent_at >= j.state_sent_at THEN e.state ELSE j.state END AS state,
    j.completed OR coalesce(e.completes, false) AS completed,
    coalesce(e.task_arn, j.task_id.task_arn) AS task_arn,
    CASE WHEN e.completes OR e.task_arn IS NOT NULL THEN TIMESTAMP '2025-03-02' ELSE j.updated_at END AS updated_at,
    coalesce(e.applied_events, 0) AS applied_events,
    coalesce(e.rejected_events, 0) AS rejected_events
FROM stated_jobs j
LEFT JOIN per_job e USING (job_id)
