-- uses: stated_jobs, parsed_payloads
SELECT job_id, organization_id, user_id, state, stored_package_id AS package_id, payload_type, dataset_id,
    CASE WHEN json_type(doc, '$.files') = 'ARRAY' THEN json_array_length(doc, '$.files')::INTEGER END AS file_count
FROM stated_jobs
JOIN parsed_payloads USING (payload_id)
WHERE NOT completed AND state IS NOT NULL
