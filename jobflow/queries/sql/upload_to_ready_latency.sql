-- uses: parsed_payloads
WITH typed AS (
    SELECT s.job_id, j.organization_id, p.json_package_id AS package_id, p.payload_type, s.state, s.sent_at
    FROM job_state s
    JOIN jobs j ON j.id = s.job_id
    JOIN parsed_payloads p USING (payload_id)
    WHERE p.valid
), uploads AS (
    SELECT job_id, organization_id, package_id, min(sent_at) AS started_at
    FROM typed
    WHERE payload_type = 'Upload' AND state = 'UPLOADING'
    GROUP BY ALL
)
SELECT u.*, w.job_id AS workflow_job_id, w.sent_at AS ready_at,
    date_diff('microsecond', u.started_at, w.sent_at) / 1e6 AS latency_seconds
FROM uploads u
LEFT JOIN typed w ON w.organization_id = u.organization_id AND w.package_id = u.package_id
    AND w.payload_type = 'Workflow' AND w.state = 'SUCCEEDED' AND w.sent_at >= u.started_at
QUALIFY row_number() OVER (PARTITION BY u.job_id ORDER BY w.sent_at, w.job_id) = 1
