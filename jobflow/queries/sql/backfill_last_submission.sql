SELECT q.organization_id, q.slots_allowed, coalesce(max(s.sent_at), q.submitted_at) AS submitted_at,
    max(s.created_at) AS recorded_at
FROM organization_quota q
LEFT JOIN jobs j USING (organization_id)
LEFT JOIN job_state s ON s.job_id = j.id AND s.state = 'SUBMITTED'
GROUP BY q.organization_id, q.slots_allowed, q.submitted_at
