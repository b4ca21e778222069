-- uses: resolved_events
SELECT event_id, if(payload_id IS NULL, 'manifest', 'table') AS origin, status, payload_type, package_id, dataset_id
FROM resolved_events
