-- uses: stated_jobs
SELECT job_id, organization_id, user_id, payload_id, state, created_at, updated_at,
    json_object(
        'id', job_id, 'organizationId', organization_id, 'userId', user_id, 'payloadId', payload_id, 'state', state,
        'createdAt', strftime(created_at, '%Y-%m-%dT%H:%M:%S.%fZ'),
        'updatedAt', strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%fZ')
    )::VARCHAR AS job_json
FROM stated_jobs
WHERE state IS NOT NULL
    AND organization_id IN (SELECT organization_id FROM organization_quota)
    AND organization_id IN (SELECT organization_id FROM api_requests WHERE operation = 'getAllJobs')
