SELECT id AS state_id, job_id, state, sent_at, created_at, count(*) OVER report AS copies,
    min(created_at) OVER report AS first_created_at
FROM job_state
WINDOW report AS (PARTITION BY job_id, state, sent_at)
QUALIFY row_number() OVER (report ORDER BY created_at DESC NULLS LAST, id DESC) = 1
