-- uses: stated_jobs
SELECT job_id, organization_id, state, user_id, payload_id, completed, submitted_at, created_at, updated_at
FROM stated_jobs
WHERE state IN ('AVAILABLE', 'RUNNING') AND organization_id IN (SELECT organization_id FROM organization_quota)
