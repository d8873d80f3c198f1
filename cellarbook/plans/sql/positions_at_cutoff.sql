-- Every SKU's net quantity before February 2025.
SELECT sku, sum(quantity)::BIGINT AS ending_inventory
FROM enriched_trades
WHERE timestamp < TIMESTAMP '2025-02-01'
GROUP BY sku
