-- The rows of all price files as they are, with their times as text.
SELECT quote_id, ts::VARCHAR AS timestamp, price_usd, NULL::VARCHAR AS venue FROM market_prices
UNION ALL
SELECT quote_id, ts, price_usd, venue FROM late_prices
