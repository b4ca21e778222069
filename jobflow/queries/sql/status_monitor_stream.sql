-- uses: decoded_messages, stated_jobs, parsed_payloads, announced_states
SELECT d.receipt,
    CASE
        WHEN m.receipt IS NULL THEN 'unreadable'
        WHEN j.job_id IS NULL THEN 'unknown_job'
        WHEN p.valid IS NOT TRUE THEN 'no_payload'
        WHEN p.payload_type = 'Append' THEN 'append_skipped'
        WHEN k.package_id IS NULL THEN 'package_gone'
        ELSE 'package_updated'
    END AS outcome,
    m.job_id, m.state, m.sent_at,
    CASE
        WHEN j.task_id.task_arn IS NOT NULL AND j.task_id.cluster_arn IS NOT NULL THEN j.task_id.task_arn
        WHEN j.job_id IS NOT NULL THEN m.task_arn
    END AS task_arn,
    CASE WHEN outcome = 'package_updated' THEN a.package_state END AS package_state
FROM status_messages d
LEFT JOIN decoded_messages m ON m.receipt = d.receipt AND m.problem IS NULL
LEFT JOIN stated_jobs j ON j.job_id = m.job_id AND j.state IS NOT NULL
LEFT JOIN parsed_payloads p ON p.payload_id = j.payload_id
LEFT JOIN packages k ON k.organization_id = j.organization_id AND k.package_id = p.json_package_id
LEFT JOIN announced_states a ON a.state = m.state
