-- uses: queued_jobs
WITH users AS (
    SELECT organization_id, user_id, count(*) AS queued, count(submitted_at) AS served, served / queued AS x
    FROM queued_jobs
    WHERE user_id IS NOT NULL
    GROUP BY organization_id, user_id
)
SELECT organization_id, count(*) AS user_count, sum(queued)::BIGINT AS queued_jobs, sum(served)::BIGINT AS served_jobs,
    min(x) AS least_share, sum(x) * sum(x) / nullif(count(*) * sum(x * x), 0) AS fairness
FROM users
GROUP BY organization_id
