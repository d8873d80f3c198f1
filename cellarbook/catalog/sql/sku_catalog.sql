-- The nested products as 20 flat columns.
SELECT id, code AS sku,
       product_category.id AS product_category_id, product_category.name AS product_category_name,
       p.region.id AS region_id, p.region.name AS region_name,
       p.region.country.id AS country_id, p.region.country.name AS country_name,
       sub_varietal.id AS sub_varietal_id, sub_varietal.name AS sub_varietal_name,
       brand.id AS brand_id, brand.name AS brand_name,
       attribute_json.*
FROM products p
