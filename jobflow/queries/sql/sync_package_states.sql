-- uses: resolved_events, announced_states
SELECT e.event_id, e.job_id, e.organization_id, e.package_id,
    if(k.package_id IS NULL, 'cancel_job', 'set_state') AS outcome,
    CASE WHEN k.package_id IS NOT NULL THEN a.package_state END AS package_state,
    k.package_id IS NOT NULL AND e.event_id = max(e.event_id) OVER (PARTITION BY e.organization_id, e.package_id)
        AS is_last
FROM resolved_events e
JOIN announced_states a ON a.state = CASE
    WHEN e.kind IN ('Successful', 'LostTask') THEN e.state
    WHEN e.kind IN ('TaskCreationFailed', 'FailedLostTask') THEN 'FAILED'
END
LEFT JOIN packages k ON k.organization_id = e.organization_id AND k.package_id = e.package_id
WHERE e.payload_type <> 'Append'
