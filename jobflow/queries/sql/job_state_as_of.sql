SELECT job_id,
    last(state ORDER BY sent_at, created_at NULLS FIRST, id) AS true_state,
    last(state ORDER BY sent_at, created_at NULLS FIRST, id)
        FILTER (created_at IS NULL OR created_at <= TIMESTAMP '2025-02-28 12:00:00') AS known_state,
    true_state IS DISTINCT FROM known_state AS differs
FROM job_state
WHERE sent_at <= TIMESTAMP '2025-02-28 12:00:00' AND job_id IN (SELECT id FROM jobs)
GROUP BY job_id
