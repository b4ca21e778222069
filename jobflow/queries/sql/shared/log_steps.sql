-- The state log with each row's place in its job's history and the row that follows it.
SELECT *,
    row_number() OVER in_log_order AS step_number,
    lead(state) OVER in_log_order AS next_state,
    lead(sent_at) OVER in_log_order AS next_sent_at
FROM job_state
WINDOW in_log_order AS (PARTITION BY job_id ORDER BY sent_at, created_at NULLS FIRST, id)
