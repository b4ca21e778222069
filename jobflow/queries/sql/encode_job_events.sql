WITH shaped AS (
    SELECT DISTINCT event_id, kind, job_id, state, receipt,
        {
            importId: job_id, organizationId: organization_id, userId: user_id, payloadId: payload_id,
            manifestUri: {value: manifest_uri}, sentAt: strftime(sent_at, '%Y-%m-%dT%H:%M:%S.%fZ')
        } AS header,
        CASE WHEN task_id.task_arn IS NOT NULL AND task_id.cluster_arn IS NOT NULL
            THEN {taskArn: task_id.task_arn, clusterArn: task_id.cluster_arn} END AS task,
        CASE WHEN cause IS NOT NULL THEN {throwable: cause} END AS error
    FROM job_events
)
SELECT event_id, kind, job_id,
    CASE kind
        WHEN 'Successful'
            THEN to_json(struct_insert(header, taskId := task, jobState := state, receiptHandle := receipt))
        WHEN 'LostTask' THEN to_json(struct_insert(header, jobState := state, receiptHandle := receipt))
        WHEN 'TaskCreationFailed' THEN to_json(struct_insert(header, cause := error))
        WHEN 'FailedLostTask' THEN to_json(header)
        WHEN 'PackageLost' THEN to_json(struct_insert(header, receiptHandle := receipt))
    END::VARCHAR AS event_json
FROM shaped
WHERE event_json IS NOT NULL
