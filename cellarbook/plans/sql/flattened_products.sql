-- The catalog's leaves under their full paths.
SELECT * RENAME (
    sku AS code, country_id AS region_country_id, country_name AS region_country_name,
    abv AS attribute_json_abv, bottle_ml AS attribute_json_bottle_ml, year AS attribute_json_year,
    age AS attribute_json_age, grape_variety AS attribute_json_grape_variety,
    grain_variety AS attribute_json_grain_variety, blend AS attribute_json_blend,
    barrel_type AS attribute_json_barrel_type
)
FROM sku_catalog
