-- Every order with its status.
SELECT timestamp, trace_id, details, action, sku, quantity,
       CASE WHEN quantity IS NULL THEN 'unreadable'
            WHEN trace_id IN (SELECT trace_id FROM log_messages WHERE message_type = 'TRANSACTION') THEN 'confirmed'
            ELSE 'unconfirmed'
       END AS status
FROM decoded_orders
