-- Each priced trade with every catalog row of its SKU, and its calendar fields.
SELECT t.timestamp, 'ORDER' AS message_type, t.trace_id, t.action, t.sku, t.quantity,
       c.* EXCLUDE (id, sku) REPLACE (year(t.timestamp)::INT AS year),
       t.price_time, t.market_price, t.transaction_value, t.quarter, weekofyear(t.timestamp)::INT AS week
FROM quarterly_priced_trades t
LEFT JOIN sku_catalog c ON c.sku = t.sku
