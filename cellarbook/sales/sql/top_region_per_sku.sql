-- The leading region of each SKU and quarter.
SELECT * FROM region_volumes
QUALIFY row_number() OVER (PARTITION BY sku, year, quarter ORDER BY quantity DESC, region_id, region_name) = 1
