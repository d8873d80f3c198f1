-- One version for each change of a SKU's brand or region.
WITH states AS (
    SELECT *, [brand_id::VARCHAR, brand_name, region_id::VARCHAR, region_name] AS state
    FROM catalog_changes
    QUALIFY applied = max(applied) OVER (PARTITION BY sku, received_at)
), changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY sku ORDER BY applied)
)
SELECT sku, (row_number() OVER in_order)::INT AS version, brand_id, brand_name, region_id, region_name,
       received_at AS valid_from, lead(received_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY sku ORDER BY applied)
