-- uses: log_steps
SELECT state AS from_state, next_state AS to_state, count(*) AS transitions, count(DISTINCT job_id) AS job_count,
    sum(date_diff('microsecond', sent_at, next_sent_at)) / 1e6 / count(*) AS mean_seconds,
    max(date_diff('microsecond', sent_at, next_sent_at)) / 1e6 AS max_seconds
FROM log_steps
WHERE next_state IS NOT NULL
GROUP BY ALL
