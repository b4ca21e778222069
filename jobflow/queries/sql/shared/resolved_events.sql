-- The distinct events with their payload, from the table or, without a payload id, from the manifest.
-- uses: parsed_payloads, readable_manifests
SELECT e.*,
    CASE
        WHEN p.payload_id IS NULL AND stored.uri IS NULL THEN 'missing'
        WHEN p.valid OR m.uri IS NOT NULL THEN 'ok'
        ELSE 'invalid'
    END AS status,
    CASE WHEN p.valid THEN p.payload_type ELSE m.payload_type END AS payload_type,
    CASE WHEN p.valid THEN p.json_package_id ELSE m.package_id END AS package_id,
    CASE WHEN p.valid THEN p.dataset_id ELSE m.dataset_id END AS dataset_id
FROM (SELECT DISTINCT * FROM job_events) e
LEFT JOIN parsed_payloads p ON p.payload_id = e.payload_id
LEFT JOIN manifests stored ON stored.uri = CASE WHEN e.payload_id IS NULL THEN e.manifest_uri END
LEFT JOIN readable_manifests m ON m.uri = stored.uri
