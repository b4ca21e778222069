-- uses: job_manifests
SELECT j.id AS job_id,
    CASE
        WHEN p.id IS NULL THEN 'no_payload'
        WHEN m.job_id IS NULL THEN 'bad_payload'
        WHEN m.payload_type = 'Upload' THEN 'unsupported'
        ELSE 'built'
    END AS outcome,
    CASE WHEN outcome = 'built' THEN m.payload_type END AS manifest_type,
    CASE WHEN outcome = 'built' THEN 's3://example-etl/jobs/' || j.id || '/manifest.json' END AS uri,
    CASE WHEN outcome = 'built' THEN m.manifest END AS manifest
FROM jobs j
LEFT JOIN payloads p ON p.id = j.payload_id
LEFT JOIN job_manifests m ON m.job_id = j.id
