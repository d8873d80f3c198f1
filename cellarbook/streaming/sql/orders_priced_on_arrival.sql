-- Each readable order with the best of the quotes that had arrived with it.
SELECT o.timestamp, o.trace_id, o.action, o.sku, o.quantity, o.received_at,
       k.timestamp AS price_time, k.price_usd AS market_price, o.quantity * k.price_usd AS order_value
FROM decoded_orders o
LEFT JOIN LATERAL (
    SELECT * FROM daily_quotes q
    WHERE q.sku = o.sku AND q.timestamp <= o.timestamp AND q.received_at <= o.received_at
    ORDER BY q.timestamp DESC, q.quote_id DESC, q.price_usd DESC NULLS LAST
    LIMIT 1
) k ON true
WHERE o.quantity IS NOT NULL
