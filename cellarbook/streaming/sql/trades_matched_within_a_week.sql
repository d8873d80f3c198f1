-- The pairs of order and confirmation that arrived at most 168 hours apart.
SELECT o.timestamp, o.trace_id, o.action, o.sku, o.quantity, c.details AS transaction_amount,
       greatest(o.received_at, c.received_at) AS matched_at
FROM decoded_orders o
JOIN log_messages c ON c.trace_id = o.trace_id AND c.message_type = 'TRANSACTION'
WHERE o.quantity IS NOT NULL
  AND c.received_at BETWEEN o.received_at - INTERVAL 168 HOUR AND o.received_at + INTERVAL 168 HOUR
