-- The trades without their texts.
SELECT timestamp, trace_id, action, sku, quantity FROM executed_trades
