-- The traces whose deadline passed without a confirmation.
SELECT trace_id,
       min(received_at) FILTER (message_type = 'ORDER') AS opened_at,
       opened_at + INTERVAL 15 MINUTE AS deadline,
       min(received_at) FILTER (message_type = 'TRANSACTION') AS confirmed_at
FROM log_messages
WHERE trace_id IS NOT NULL
GROUP BY trace_id
HAVING coalesce(confirmed_at > deadline, true) AND deadline < (SELECT max(received_at) FROM log_messages)
