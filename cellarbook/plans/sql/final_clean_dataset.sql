-- The fact table of the text log, priced from both price tables.
WITH wordings AS (
    SELECT *, unnest(regexp_extract(details, '(buy|sell)[\t-\r\x{85}\pZ]+([^\t-\r\x{85}\pZ]+)[\t-\r\x{85}\pZ]+([0-9]+)',
                                    ['action', 'sku', 'bottles']))
    FROM log_records
    WHERE message_type = 'ORDER'
), trades AS (
    SELECT o.timestamp, o.message_type, o.trace_id, o.action, o.sku,
           try_cast(bottles AS BIGINT) * CASE action WHEN 'buy' THEN -1 ELSE 1 END AS quantity
    FROM wordings o
    JOIN log_records c ON c.trace_id = o.trace_id AND c.message_type = 'TRANSACTION'
    WHERE quantity IS NOT NULL
), quotes AS (
    SELECT * FROM market_data
    WHERE sku IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku, timestamp ORDER BY quote_id DESC, price_usd DESC NULLS LAST) = 1
)
SELECT t.*, c.* EXCLUDE (id, sku) REPLACE (year(t.timestamp)::INT AS year),
       q.timestamp AS price_time, q.price_usd AS market_price, t.quantity * q.price_usd AS transaction_value,
       year(t.timestamp) || 'Q' || quarter(t.timestamp) AS quarter, weekofyear(t.timestamp)::INT AS week
FROM trades t
ASOF LEFT JOIN quotes q ON q.sku = t.sku AND t.timestamp >= q.timestamp
LEFT JOIN sku_catalog c ON c.sku = t.sku
