-- The daily quote that wins each SKU and instant, whatever its price.
SELECT sku, timestamp AS price_time, quote_id, price_usd AS market_price
FROM daily_quotes
QUALIFY row_number() OVER (PARTITION BY sku, timestamp ORDER BY quote_id DESC, price_usd DESC NULLS LAST) = 1
