-- uses: fired_alarms
WITH numbered AS (
    SELECT *, window_start - to_seconds(300 * row_number() OVER (PARTITION BY rule_name ORDER BY window_start)) AS run
    FROM fired_alarms
    WHERE rule_name IN ('scheduler_events', 'watchdog_events')
), incidents AS (
    SELECT rule_name, min(window_start) AS started_at, max(window_end) AS ended_at, count(*) AS window_count,
        sum(match_count)::BIGINT AS match_count
    FROM numbered
    GROUP BY rule_name, run
)
SELECT i.*, count(DISTINCT s.job_id) AS failed_jobs
FROM incidents i
LEFT JOIN job_state s ON s.state IN ('FAILED', 'LOST') AND s.sent_at >= i.started_at AND s.sent_at < i.ended_at
GROUP BY ALL
