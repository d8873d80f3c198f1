-- The positions of the watched SKUs and of all in the catalog, at two cutoffs.
WITH lists AS (
    SELECT 'watch' AS sku_list, sku, list_position FROM watch_list
    UNION ALL
    SELECT 'catalog', code, min(id) FROM products GROUP BY code
)
SELECT cutoff, sku_list, sku, list_position, sum(quantity)::BIGINT AS ending_inventory
FROM final_clean_dataset
JOIN lists USING (sku)
JOIN (VALUES (TIMESTAMP '2024-07-01'), (TIMESTAMP '2025-02-01')) cutoffs(cutoff) ON timestamp < cutoff
GROUP BY ALL
