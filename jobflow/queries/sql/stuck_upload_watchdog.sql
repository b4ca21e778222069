-- uses: stuck_jobs, job_manifests
WITH lined_up AS (
    SELECT *,
        row_number() OVER (ORDER BY first_sent_at, job_id) <= count(*) OVER () - (SELECT count(*) FROM upload_queue)
            AS chosen
    FROM stuck_jobs
    WHERE state = 'UPLOADING' AND tries <= 10
)
SELECT job_id, tries, first_sent_at,
    CASE WHEN NOT chosen THEN 'deferred' WHEN m.payload_type = 'Upload' THEN 'resent' ELSE 'bad_payload' END AS outcome,
    CASE WHEN outcome = 'resent' THEN m.manifest END AS manifest
FROM lined_up
LEFT JOIN job_manifests m USING (job_id)
