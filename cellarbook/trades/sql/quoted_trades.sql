-- Each trade with the daily quote in force.
SELECT t.*, q.price_time, q.market_price, t.quantity * q.market_price AS transaction_value
FROM executed_trades t
ASOF LEFT JOIN prevailing_quotes q ON q.sku = t.sku AND t.timestamp >= q.price_time
