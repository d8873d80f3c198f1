-- Each trade with the clean quotes of its last 24 hours.
SELECT t.timestamp, t.trace_id, t.action, t.sku, t.quantity, r.*
FROM executed_trades t, LATERAL (
    SELECT count(*) AS n_quotes, min(price) AS low_price, max(price) AS high_price, avg(price) AS mean_price
    FROM clean_quotes q
    WHERE q.sku = t.sku AND q.price_time > t.timestamp - INTERVAL 24 HOUR AND q.price_time <= t.timestamp
) r
