-- The newest quote of each SKU.
SELECT sku, quote_id, timestamp AS price_time, price_usd AS market_price, count(*) OVER (PARTITION BY sku) AS n_quotes
FROM daily_quotes
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY timestamp DESC, quote_id DESC, price_usd DESC NULLS LAST) = 1
