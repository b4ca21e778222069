SELECT message_id, receipt, received_at, body, count(*) OVER (PARTITION BY message_id) AS deliveries
FROM status_messages
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, receipt) = 1
