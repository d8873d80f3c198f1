-- The trades whose price differs under the corrected quotes.
WITH corrected AS (
    SELECT * FROM quote_upsert
    WHERE sku IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku, timestamp ORDER BY quote_id DESC) = 1
)
SELECT t.timestamp, t.trace_id, t.action, t.sku, t.quantity,
       t.price_time AS old_price_time, t.market_price AS old_price, t.transaction_value AS old_value,
       q.timestamp AS new_price_time, q.price_usd AS new_price, t.quantity * q.price_usd AS new_value
FROM priced_trades t
ASOF LEFT JOIN corrected q ON q.sku = t.sku AND t.timestamp >= q.timestamp
WHERE t.market_price IS DISTINCT FROM q.price_usd
