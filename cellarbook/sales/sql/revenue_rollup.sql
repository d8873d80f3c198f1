-- Sales at four levels.
SELECT CASE grouping(country_id, region_id, brand_id) WHEN 0 THEN 'brand' WHEN 1 THEN 'region'
           WHEN 3 THEN 'country' ELSE 'total' END AS level,
       country_id, region_id, brand_id,
       count(*) AS n_trades,
       count(*) - count(transaction_value) AS n_unpriced,
       count(DISTINCT sku) AS n_skus,
       sum(quantity)::BIGINT AS units,
       coalesce(sum(transaction_value), 0) AS revenue
FROM enriched_trades
WHERE action = 'sell'
GROUP BY ROLLUP (country_id, region_id, brand_id)
HAVING count(*) > 0
