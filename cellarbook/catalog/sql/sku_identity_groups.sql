-- The transitive closure of sharing an id.
WITH RECURSIVE codes AS (
    SELECT id, sku FROM sku_catalog WHERE sku IS NOT NULL
    UNION
    SELECT id, sku FROM catalog_file_products WHERE sku IS NOT NULL
), reached AS (
    SELECT sku, sku AS other FROM codes
    UNION
    SELECT r.sku, b.sku FROM reached r JOIN codes a ON a.sku = r.other JOIN codes b ON b.id = a.id
)
SELECT sku, min(other) AS group_sku, count(DISTINCT other) AS group_size FROM reached GROUP BY sku
