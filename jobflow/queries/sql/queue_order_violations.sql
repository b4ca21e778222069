-- uses: queued_jobs
SELECT a.*, min(b.submitted_at) AS first_passed_at
FROM queued_jobs a
JOIN queued_jobs b USING (organization_id, user_id)
WHERE b.available_at > a.available_at AND b.submitted_at < coalesce(a.submitted_at, TIMESTAMP 'infinity')
GROUP BY ALL
