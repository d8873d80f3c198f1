-- The traces whose first readable order is from 2025 or later.
SELECT trace_id, min(timestamp) AS timestamp, bool_or(status = 'confirmed') AS confirmed
FROM parsed_orders
WHERE status <> 'unreadable' AND trace_id IS NOT NULL
GROUP BY trace_id
HAVING min(timestamp) >= TIMESTAMP '2025-01-01'
