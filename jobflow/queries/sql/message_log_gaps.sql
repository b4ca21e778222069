-- uses: decoded_messages
WITH missing AS (
    SELECT job_id, state, sent_at, count(*) AS deliveries, min(received_at) AS first_received_at
    FROM decoded_messages
    ANTI JOIN job_state USING (job_id, state, sent_at)
    WHERE problem IS NULL AND job_id IN (SELECT id FROM jobs)
    GROUP BY ALL
)
SELECT *,
    NOT EXISTS (SELECT 1 FROM job_state s WHERE s.job_id = m.job_id AND s.sent_at >= m.sent_at) AS would_be_current
FROM missing m
