-- The log times of each trace's first order and first confirmation.
SELECT trace_id, min(ts) FILTER (message_type = 'ORDER') AS opened_at,
       min(ts) FILTER (message_type = 'TRANSACTION') AS confirmed_at
FROM log_messages
WHERE trace_id IS NOT NULL
GROUP BY trace_id
