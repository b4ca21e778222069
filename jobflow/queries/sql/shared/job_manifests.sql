-- The one-line manifest of each job that has a valid payload.
-- uses: parsed_payloads
SELECT j.id AS job_id, p.payload_type,
    format('{{"content":{},"type":"{}","importId":{},"organizationId":{}}}',
        regexp_replace(p.payload, '[\r\n]', '', 'g'), p.payload_type, to_json(j.id), j.organization_id) AS manifest
FROM jobs j
JOIN parsed_payloads p USING (payload_id)
WHERE p.valid
