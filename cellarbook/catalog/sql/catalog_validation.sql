-- Every rule of the catalog, with the subjects that break it.
SELECT 'repeated_code' AS rule, sku AS subject, count(*) AS n_products
FROM sku_catalog WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1
UNION ALL
SELECT 'brand_names', brand_id::VARCHAR, count(*)
FROM sku_catalog WHERE brand_id IS NOT NULL GROUP BY brand_id HAVING count(DISTINCT brand_name) > 1
UNION ALL
SELECT 'region_names', region_id::VARCHAR, count(*)
FROM sku_catalog WHERE region_id IS NOT NULL GROUP BY region_id HAVING count(DISTINCT region_name) > 1
UNION ALL
SELECT 'bad_code', id::VARCHAR, 1 FROM sku_catalog WHERE sku IS NULL OR NOT regexp_full_match(sku, '[^\t-\r\x{85}\pZ]+')
UNION ALL
SELECT 'no_brand', id::VARCHAR, 1 FROM sku_catalog WHERE brand_id IS NULL OR brand_name IS NULL
UNION ALL
SELECT 'no_region', id::VARCHAR, 1 FROM sku_catalog WHERE region_id IS NULL OR region_name IS NULL
