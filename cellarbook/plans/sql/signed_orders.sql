-- Every order with its signed quantity.
SELECT timestamp, trace_id, action, sku, quantity FROM decoded_orders
