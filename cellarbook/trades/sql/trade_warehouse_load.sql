-- The members of all six dimensions, each with the totals of its trades.
WITH mentions AS (
    SELECT sku, id = max(id) OVER (PARTITION BY sku) AS is_newest,
           unnest(['product', 'product_category', 'country', 'region', 'sub_varietal', 'brand']) AS dimension,
           unnest([id, product_category_id, country_id, region_id, sub_varietal_id, brand_id]) AS member_id,
           unnest([sku, product_category_name, country_name, region_name, sub_varietal_name, brand_name]) AS name
    FROM sku_catalog
), dimensions AS (
    SELECT unnest(['product', 'product_category', 'country', 'region', 'sub_varietal', 'brand']) AS dimension
), members AS (
    SELECT dimension, member_id, first(name ORDER BY n DESC, name) AS name
    FROM (SELECT dimension, member_id, name, count(name) AS n FROM mentions WHERE member_id IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
    UNION ALL
    SELECT dimension, NULL, NULL FROM dimensions
), facts AS (
    SELECT d.dimension, m.member_id, t.*
    FROM priced_trades t
    CROSS JOIN dimensions d
    LEFT JOIN mentions m ON m.sku = t.sku AND m.dimension = d.dimension AND m.is_newest
)
SELECT m.dimension, m.member_id, m.name, count(f.quantity) AS n_trades,
       coalesce(sum(f.quantity), 0)::BIGINT AS net_quantity,
       coalesce(sum(f.transaction_value) FILTER (f.action = 'sell'), 0) AS revenue
FROM members m
LEFT JOIN facts f ON f.dimension = m.dimension AND f.member_id IS NOT DISTINCT FROM m.member_id
GROUP BY ALL
