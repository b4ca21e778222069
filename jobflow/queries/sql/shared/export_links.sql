-- The links from a source package to the package exported from it.
-- uses: parsed_payloads
SELECT j.organization_id, p.json_package_id AS package_id, p.payload_id,
    TRY_CAST(regexp_extract(p.doc ->> 'sourcePackageId', '^-?[0-9]+$') AS BIGINT) AS source_id
FROM jobs j
JOIN parsed_payloads p USING (payload_id)
WHERE p.valid AND p.payload_type = 'Export' AND source_id IS NOT NULL
