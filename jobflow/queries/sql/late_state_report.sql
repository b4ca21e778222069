WITH judged AS (
    SELECT *, date_diff('microsecond', sent_at, created_at) / 1e6 AS lag,
        EXISTS (
            SELECT 1 FROM job_state o
            WHERE o.job_id = s.job_id AND o.created_at < s.created_at AND o.sent_at > s.sent_at
        ) AS out_of_order
    FROM job_state s
)
SELECT sent_at::DATE AS report_day, state, count(*) AS row_count, count(*) - count(created_at) AS unstamped_rows,
    count(*) FILTER (lag > 60) AS late_rows, count(*) FILTER (out_of_order) AS out_of_order_rows,
    max(lag) AS max_lag_seconds
FROM judged
GROUP BY ALL
