-- uses: decoded_messages
SELECT job_id, task_arn,
    min(sent_at) FILTER (state = 'RUNNING') AS started_at,
    max(sent_at) FILTER (state <> 'RUNNING') AS stopped_at,
    first(state ORDER BY sent_at DESC, state) FILTER (state <> 'RUNNING') AS end_state,
    CASE WHEN stopped_at >= started_at THEN date_diff('microsecond', started_at, stopped_at) / 1e6 END AS run_seconds
FROM decoded_messages
WHERE problem IS NULL AND state <> 'PENDING'
GROUP BY job_id, task_arn
