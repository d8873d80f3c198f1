-- Every pair of a readable order and a confirmation of its trace.
SELECT o.timestamp, 'ORDER' AS message_type, o.trace_id, o.details, o.action, o.sku, o.quantity,
       c.details AS transaction_amount
FROM decoded_orders o
JOIN log_messages c ON c.trace_id = o.trace_id AND c.message_type = 'TRANSACTION'
WHERE o.quantity IS NOT NULL
