-- The leading regions as read back from CSV, which cannot tell empty text from null.
SELECT * REPLACE (nullif(region_name, '') AS region_name) FROM top_region_per_sku
