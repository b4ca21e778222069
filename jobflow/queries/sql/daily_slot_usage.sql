-- uses: motion_periods
SELECT organization_id, midnight::DATE AS report_day,
    sum(date_diff('microsecond', greatest(started_at, midnight), least(ended_at, midnight + INTERVAL 1 DAY))) / 1e6
        AS slot_seconds,
    count(DISTINCT job_id) AS job_count
FROM motion_periods
JOIN generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2025-02-28', INTERVAL 1 DAY) days (midnight)
    ON started_at < midnight + INTERVAL 1 DAY AND ended_at > midnight
GROUP BY ALL
