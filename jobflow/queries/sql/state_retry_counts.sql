SELECT job_id, state, count(*) AS entries, count(DISTINCT sent_at) AS distinct_entries,
    min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM job_state
WHERE job_id IN (SELECT id FROM jobs)
GROUP BY ALL
