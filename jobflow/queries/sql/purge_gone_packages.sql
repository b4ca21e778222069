-- uses: parsed_payloads
SELECT p.payload_id, p.json_package_id AS package_id, count(DISTINCT j.id) AS removed_jobs,
    count(s.id) AS removed_state_rows
FROM parsed_payloads p
JOIN jobs j USING (payload_id)
LEFT JOIN job_state s ON s.job_id = j.id
LEFT JOIN packages k ON k.organization_id = j.organization_id AND k.package_id = p.json_package_id
WHERE p.valid
GROUP BY p.payload_id, p.json_package_id
HAVING bool_and(j.completed) AND count(k.package_id) = 0
