-- Net quantity per SKU, quarter and region.
SELECT sku, year, quarter, region_id, region_name, sum(quantity)::BIGINT AS quantity
FROM enriched_trades
WHERE quarter IS NOT NULL AND region_id IS NOT NULL AND region_name IS NOT NULL
GROUP BY ALL
