-- The jobs that could start now, ranked.
-- uses: counted_jobs
SELECT c.*, u.last_submitted, organization_load / slots_allowed AS used_share,
    row_number() OVER (ORDER BY u.last_submitted, organization_load / slots_allowed, state_sent_at, job_id)
        AS queue_rank
FROM counted_jobs c
JOIN (
    SELECT organization_id, user_id, max(coalesce(submitted_at, TIMESTAMP '1900-01-01')) AS last_submitted
    FROM jobs
    GROUP BY ALL
) u USING (organization_id, user_id)
WHERE state = 'AVAILABLE' AND organization_load < slots_allowed AND package_load = 0
