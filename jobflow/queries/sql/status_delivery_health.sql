-- uses: decoded_messages
WITH delays AS (
    SELECT m.received_at::DATE AS report_day, m.message_id, d.problem,
        CASE WHEN d.problem IS NULL THEN (epoch_us(m.received_at) - epoch_us(d.sent_at)) / 1e6 END AS delay
    FROM status_messages m
    JOIN decoded_messages d USING (receipt)
)
SELECT report_day,
    count(*) AS deliveries,
    count(*) - count(DISTINCT message_id) AS repeats,
    count(problem) AS unreadable,
    count(*) FILTER (delay > 60) AS late,
    max(delay) AS max_delay_seconds
FROM delays
GROUP BY report_day
