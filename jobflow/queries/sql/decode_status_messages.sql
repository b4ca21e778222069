-- uses: decoded_messages
SELECT m.receipt, m.problem, r.job_id, r.task_arn, r.cluster_arn, r.state,
    url_decode(replace(r.params_file, '+', ' ')) AS manifest_uri, r.sent_at
FROM decoded_messages m
LEFT JOIN decoded_messages r ON r.receipt = m.receipt AND r.problem IS NULL
