-- Each trade with the quote in force.
SELECT t.*, q.price_time, q.quote_id, q.market_price
FROM bare_trades t
ASOF LEFT JOIN prevailing_quotes q ON q.sku = t.sku AND t.timestamp >= q.price_time
