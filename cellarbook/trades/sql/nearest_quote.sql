-- Each trade with the closest clean quote within a week.
SELECT t.timestamp, t.trace_id, t.action, t.sku, t.quantity,
       n.price_time, n.price AS market_price, t.quantity * n.price AS transaction_value
FROM executed_trades t
LEFT JOIN LATERAL (
    SELECT * FROM clean_quotes q
    WHERE q.sku = t.sku AND q.price_time BETWEEN t.timestamp - INTERVAL 168 HOUR AND t.timestamp + INTERVAL 168 HOUR
    ORDER BY abs(epoch_us(q.price_time) - epoch_us(t.timestamp)), q.price_time
    LIMIT 1
) n ON true
