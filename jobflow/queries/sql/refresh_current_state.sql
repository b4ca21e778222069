WITH per_job AS (
    SELECT job_id,
        last(state ORDER BY sent_at, created_at NULLS FIRST, id) FILTER (NOT is_new) AS old_state,
        last(s ORDER BY sent_at, created_at NULLS FIRST, id) AS latest,
        bool_or(is_new) AS has_new
    FROM (SELECT *, coalesce(created_at >= TIMESTAMP '2025-02-28', false) AS is_new FROM job_state) s
    GROUP BY job_id
)
SELECT job_id, old_state, latest.state, latest.sent_at,
    CASE
        WHEN old_state IS NULL THEN 'inserted'
        WHEN NOT has_new THEN 'untouched'
        WHEN latest.is_new THEN 'replaced'
        ELSE 'kept'
    END AS change_kind
FROM per_job
