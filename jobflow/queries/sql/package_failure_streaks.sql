-- uses: stated_jobs
WITH finished AS (
    SELECT j.job_id, j.organization_id, p.package_id, j.state_sent_at, j.state IN ('FAILED', 'LOST') AS failed
    FROM stated_jobs j
    JOIN payloads p ON p.id = j.payload_id
    WHERE p.package_id IS NOT NULL AND j.state IN ('NOT_PROCESSING', 'SUCCEEDED', 'FAILED', 'LOST')
), counted AS (
    SELECT *,
        count(*) FILTER (NOT failed) OVER (package ORDER BY state_sent_at, job_id) AS successes_before,
        count(*) FILTER (NOT failed) OVER package AS successes
    FROM finished
    WINDOW package AS (PARTITION BY organization_id, package_id)
)
SELECT first(job_id ORDER BY state_sent_at, job_id) AS first_job_id, organization_id, package_id,
    count(*) AS failed_jobs, min(state_sent_at) AS started_at, max(state_sent_at) AS ended_at,
    successes_before < successes AS recovered
FROM counted
WHERE failed
GROUP BY organization_id, package_id, successes_before, successes
HAVING count(*) > 1
