-- The watched SKUs' net quantity before February 2025.
SELECT sku, sum(quantity)::BIGINT AS ending_inventory, list_position
FROM enriched_trades
JOIN watch_list USING (sku)
WHERE timestamp < TIMESTAMP '2025-02-01'
GROUP BY ALL
