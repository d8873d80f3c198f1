-- The last row applied for each SKU.
SELECT * EXCLUDE (file_name, position, received_at, applied),
       CASE count(file_name) OVER same_sku
           WHEN 0 THEN 'kept'
           WHEN count(*) OVER same_sku THEN 'inserted'
           ELSE 'replaced'
       END AS status,
       file_name
FROM catalog_changes
WINDOW same_sku AS (PARTITION BY sku)
QUALIFY applied = max(applied) OVER same_sku
