-- uses: readable_manifests, stated_jobs
SELECT q.message_id, m.job_id,
    CASE
        WHEN m.job_id IS NULL THEN 'unreadable'
        WHEN j.state IS NULL THEN 'unknown_job'
        WHEN j.state <> 'UPLOADING' THEN 'obsolete'
        WHEN row_number() OVER (PARTITION BY m.job_id ORDER BY q.sent_at, q.message_id) > 1 THEN 'repeat'
        ELSE 'needed'
    END AS verdict
FROM upload_queue q
LEFT JOIN readable_manifests m USING (message_id)
LEFT JOIN stated_jobs j ON j.job_id = m.job_id
