-- The windows in which an alarm rule reaches its threshold.
SELECT rule_name,
    time_bucket(to_seconds(seconds), ts, TIMESTAMP '1970-01-01') AS window_start,
    time_bucket(to_seconds(seconds), ts, TIMESTAMP '1970-01-01') + to_seconds(seconds) AS window_end,
    count(*) AS match_count
FROM log_lines
JOIN (VALUES
    ('scheduler_exit', 'Scheduler completed without processing all events', 60, 1),
    ('watchdog_exit', 'WatchDog completed without processing all events', 60, 1),
    ('scheduler_events', 'Scheduler failed to complete event', 300, 10),
    ('watchdog_events', 'WatchDog failed to complete event', 300, 10),
    ('upload_complete', 'UploadComplete failed to complete upload', 60, 10),
    ('create_job', 'CreateJob failed to create job', 60, 10),
    ('get_job', 'GetJob failed to get job', 60, 10),
    ('get_all_jobs', 'GetAllJobs failed to get all jobs', 60, 10)
) rules (rule_name, phrase, seconds, threshold) ON contains(line, phrase)
GROUP BY ALL
HAVING count(*) >= min(threshold)
