-- Each trade with the best of the quotes that had arrived by its time.
SELECT t.timestamp, t.trace_id, t.action, t.sku, t.quantity,
       k.timestamp AS known_price_time, k.price_usd AS known_price,
       t.market_price, t.market_price IS DISTINCT FROM k.price_usd AS differs
FROM priced_trades t
LEFT JOIN LATERAL (
    SELECT * FROM daily_quotes q
    WHERE q.sku = t.sku AND q.timestamp <= t.timestamp AND q.received_at <= t.timestamp
    ORDER BY q.timestamp DESC, q.quote_id DESC, q.price_usd DESC NULLS LAST
    LIMIT 1
) k ON true
