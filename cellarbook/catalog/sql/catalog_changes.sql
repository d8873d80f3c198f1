-- Base and delivered products with a code, numbered in the order in which they apply.
SELECT *, row_number() OVER (ORDER BY received_at NULLS FIRST, file_name, position, id) AS applied
FROM (
    SELECT * FROM sku_catalog
    UNION ALL BY NAME
    SELECT p.*, f.received_at FROM catalog_file_products p JOIN catalog_files f USING (file_name)
)
WHERE sku IS NOT NULL
