-- uses: readable_manifests
SELECT uri,
    nullif(regexp_extract(uri, '(?s)^s3://([^/]+)/(.+)$', 1), '') AS bucket,
    nullif(regexp_extract(uri, '(?s)^s3://([^/]+)/(.+)$', 2), '') AS object_key,
    job_id IS NOT NULL AS readable, manifest_type, job_id, organization_id, package_id, dataset_id, user_id
FROM manifests
LEFT JOIN readable_manifests USING (uri)
