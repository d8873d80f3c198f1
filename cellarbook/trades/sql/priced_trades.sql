-- Each trade with its price and value.
SELECT timestamp, trace_id, action, sku, quantity, price_time, market_price, transaction_value FROM quoted_trades
