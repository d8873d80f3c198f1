-- Each message once, with its first arrival.
SELECT ts AS timestamp, message_type, trace_id, details, min(received_at) AS first_received FROM log_messages
GROUP BY ALL
