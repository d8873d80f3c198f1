-- The fact table of the text log as read back from CSV, which cannot tell empty text from null.
SELECT * REPLACE (
    nullif(trace_id, '') AS trace_id,
    nullif(product_category_name, '') AS product_category_name,
    nullif(region_name, '') AS region_name,
    nullif(country_name, '') AS country_name,
    nullif(sub_varietal_name, '') AS sub_varietal_name,
    nullif(brand_name, '') AS brand_name,
    nullif(grape_variety, '') AS grape_variety,
    nullif(grain_variety, '') AS grain_variety,
    nullif(blend, '') AS blend,
    nullif(barrel_type, '') AS barrel_type
)
FROM final_clean_dataset
