-- Each delivered product as 20 flat columns.
SELECT file_name, position,
       try_cast(element ->> '$.id' AS BIGINT) AS id,
       element ->> '$.code' AS sku,
       try_cast(element ->> '$.product_category.id' AS BIGINT) AS product_category_id,
       element ->> '$.product_category.name' AS product_category_name,
       try_cast(element ->> '$.region.id' AS BIGINT) AS region_id,
       element ->> '$.region.name' AS region_name,
       try_cast(element ->> '$.region.country.id' AS BIGINT) AS country_id,
       element ->> '$.region.country.name' AS country_name,
       try_cast(element ->> '$.sub_varietal.id' AS BIGINT) AS sub_varietal_id,
       element ->> '$.sub_varietal.name' AS sub_varietal_name,
       try_cast(element ->> '$.brand.id' AS BIGINT) AS brand_id,
       element ->> '$.brand.name' AS brand_name,
       try_cast(element ->> '$.attribute_json.abv' AS DOUBLE) AS abv,
       try_cast(element ->> '$.attribute_json.bottle_ml' AS DOUBLE) AS bottle_ml,
       try_cast(element ->> '$.attribute_json.year' AS BIGINT) AS year,
       try_cast(element ->> '$.attribute_json.age' AS BIGINT) AS age,
       element ->> '$.attribute_json.grape_variety' AS grape_variety,
       element ->> '$.attribute_json.grain_variety' AS grain_variety,
       element ->> '$.attribute_json.blend' AS blend,
       element ->> '$.attribute_json.barrel_type' AS barrel_type
FROM catalog_elements
