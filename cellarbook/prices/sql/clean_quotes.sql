-- The usable daily quote that wins each SKU and instant.
SELECT sku, timestamp AS price_time, quote_id, price_usd AS price
FROM daily_quotes
WHERE isfinite(price_usd) AND price_usd > 0
QUALIFY row_number() OVER (PARTITION BY sku, timestamp ORDER BY quote_id DESC, price_usd DESC) = 1
