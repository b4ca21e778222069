-- uses: decoded_messages, usable_creations
SELECT m.receipt, m.job_id, m.state, m.sent_at, if(c.request_id IS NULL, 'still_unknown', 'recovered') AS outcome,
    c.request_id, c.organization_id
FROM decoded_messages m
LEFT JOIN usable_creations c ON c.job_uuid = m.job_id AND c.attempt = 1
WHERE m.problem IS NULL AND m.job_id NOT IN (SELECT id FROM jobs)
