-- The ORDER messages.
SELECT ts AS timestamp, message_type, trace_id, details FROM log_messages WHERE message_type = 'ORDER'
