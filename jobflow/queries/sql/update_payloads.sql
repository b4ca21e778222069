-- uses: parsed_requests
WITH winners AS (
    SELECT j.payload_id, r.body, r.received_at, r.request_id
    FROM parsed_requests r
    JOIN jobs j ON j.id = r.job_uuid
    WHERE r.operation = 'updatePayload' AND r.valid
    QUALIFY row_number() OVER (PARTITION BY j.payload_id ORDER BY r.received_at DESC, r.request_id DESC) = 1
)
SELECT p.id AS payload_id, coalesce(w.body, p.payload) AS payload, p.package_id,
    coalesce(w.received_at, p.updated_at) AS updated_at, w.request_id
FROM payloads p
LEFT JOIN winners w ON w.payload_id = p.id
