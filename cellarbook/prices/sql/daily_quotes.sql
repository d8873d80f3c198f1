-- The rows of the daily price files that have a SKU and a time.
SELECT sku, timestamp, quote_id, price_usd, received_at
FROM price_rows
WHERE NOT is_late AND sku IS NOT NULL AND timestamp IS NOT NULL
