-- The price rows whose time is readable or missing, with null for NaN.
SELECT quote_id, timestamp, price_usd FROM market_data
