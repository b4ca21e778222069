-- uses: stated_jobs
WITH judged AS (
    SELECT *,
        job_id IN (SELECT job_id FROM job_state WHERE state IN ('NOT_PROCESSING', 'SUCCEEDED', 'FAILED', 'LOST'))
            AS was_terminal
    FROM stated_jobs
)
SELECT job_id, completed, state,
    CASE
        WHEN state IS NULL THEN 'no_states'
        WHEN NOT completed AND was_terminal THEN 'flag_missing'
        WHEN NOT completed AND state = 'CANCELLED' THEN 'cancelled_open'
        WHEN completed AND NOT was_terminal AND state <> 'CANCELLED' THEN 'flag_unfounded'
        WHEN completed AND state NOT IN ('NOT_PROCESSING', 'SUCCEEDED', 'FAILED', 'LOST', 'CANCELLED') THEN 'reopened'
    END AS finding
FROM judged
WHERE finding IS NOT NULL
