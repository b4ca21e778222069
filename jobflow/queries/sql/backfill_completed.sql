-- uses: stated_jobs
WITH judged AS (
    SELECT *, coalesce(state IN ('SUCCEEDED', 'FAILED', 'CANCELLED', 'NOT_PROCESSING', 'LOST'), false) AS ended
    FROM stated_jobs
)
SELECT job_id, state, j.completed OR ended AS completed, ended AND NOT j.completed AS changed FROM judged j
