-- uses: parsed_payloads
SELECT payload_id, coalesce(json_package_id, stored_package_id) AS package_id,
    CASE
        WHEN (doc ->> 'packageId') IS NULL THEN 'no_value'
        WHEN json_package_id IS NULL THEN 'bad_value'
        WHEN stored_package_id IS NULL THEN 'filled'
        WHEN stored_package_id <> json_package_id THEN 'corrected'
        ELSE 'unchanged'
    END AS outcome
FROM parsed_payloads
