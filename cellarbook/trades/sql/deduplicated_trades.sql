-- The last order of each trace, beside what all its pairs book.
SELECT trace_id, timestamp, action, sku, quantity,
       count(*) OVER same_trace AS n_booked, (sum(quantity) OVER same_trace)::BIGINT AS booked_quantity
FROM executed_trades
WINDOW same_trace AS (PARTITION BY trace_id)
QUALIFY row_number() OVER (same_trace ORDER BY timestamp DESC NULLS LAST, quantity DESC, sku DESC, action DESC) = 1
