-- The TRANSACTION messages that have a trace.
SELECT trace_id, details AS transaction_amount
FROM log_messages
WHERE message_type = 'TRANSACTION' AND trace_id IS NOT NULL
