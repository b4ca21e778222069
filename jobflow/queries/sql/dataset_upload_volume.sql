-- uses: stated_jobs, parsed_payloads
SELECT organization_id, dataset_id, count(*) AS uploads, count(DISTINCT json_package_id) AS package_count,
    sum(coalesce(json_array_length(doc, '$.files'), 0))::BIGINT AS file_count,
    sum(greatest(TRY_CAST(regexp_extract(doc ->> 'size', '^-?[0-9]+$') AS BIGINT), 0))::BIGINT AS total_bytes
FROM (SELECT DISTINCT organization_id, payload_id FROM stated_jobs WHERE state IN ('NOT_PROCESSING', 'SUCCEEDED'))
JOIN parsed_payloads USING (payload_id)
WHERE valid AND payload_type = 'Upload'
GROUP BY ALL
