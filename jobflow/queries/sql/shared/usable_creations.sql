-- The well-formed create requests, numbered per job id in order of arrival.
-- uses: parsed_requests
SELECT *, row_number() OVER (PARTITION BY job_uuid ORDER BY received_at, request_id) AS attempt
FROM parsed_requests
WHERE operation = 'create' AND organization_id IS NOT NULL AND valid AND job_uuid IS NOT NULL
