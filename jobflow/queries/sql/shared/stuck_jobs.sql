-- The unfinished jobs that entered their current state by half an hour before March 2025.
-- uses: stated_jobs
SELECT job_id, j.organization_id, state, count(*) AS tries, min(s.sent_at) AS first_sent_at
FROM stated_jobs j
JOIN job_state s USING (job_id, state)
WHERE (j.in_motion OR state IN ('UPLOADING', 'AVAILABLE')) AND s.sent_at <= TIMESTAMP '2025-02-28 23:30:00'
GROUP BY ALL
