-- uses: parsed_payloads, announced_states
WITH judged_jobs AS (
    SELECT id,
        CASE
            WHEN NOT regexp_full_match(id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') THEN 'bad_id'
            WHEN payload_id NOT IN (SELECT payload_id FROM parsed_payloads WHERE valid) THEN 'no_payload'
            ELSE 'loaded'
        END AS verdict
    FROM jobs
), verdicts AS (
    SELECT 'payloads' AS table_name, if(valid, 'loaded', 'bad_payload') AS verdict FROM parsed_payloads
    UNION ALL
    SELECT 'jobs', verdict FROM judged_jobs
    UNION ALL
    SELECT 'job_state',
        CASE
            WHEN NOT regexp_full_match(id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') THEN 'bad_id'
            WHEN state NOT IN (SELECT state FROM announced_states) THEN 'bad_state'
            WHEN job_id NOT IN (SELECT id FROM judged_jobs WHERE verdict = 'loaded') THEN 'no_job'
            ELSE 'loaded'
        END
    FROM job_state
    UNION ALL
    SELECT 'organization_quota', 'loaded' FROM organization_quota
)
SELECT table_name, verdict, count(*) AS row_count FROM verdicts GROUP BY ALL
