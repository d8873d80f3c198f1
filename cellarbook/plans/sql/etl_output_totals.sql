-- The rows and totals of the batch job's seven outputs.
WITH leaders AS (
    SELECT max(quantity) AS quantity
    FROM (
        SELECT sku, quarter, region_id, region_name, sum(quantity) AS quantity
        FROM final_clean_dataset
        WHERE quarter IS NOT NULL AND region_id IS NOT NULL AND region_name IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY sku, quarter
), revenues AS (
    SELECT coalesce(sum(transaction_value), 0) AS revenue
    FROM final_clean_dataset
    WHERE action = 'sell' AND year = 2024 AND week <= 21 AND brand_id IS NOT NULL AND brand_name IS NOT NULL
    GROUP BY brand_id, brand_name, sku
)
SELECT 'merged_log' AS output, count(*) AS n_rows, NULL::BIGINT AS total_quantity, NULL::DOUBLE AS total_value
FROM merged_log
UNION ALL
SELECT 'market_data', count(*), NULL, coalesce(sum(abs(price_usd)), 0) FROM market_data
UNION ALL
SELECT 'final_clean_dataset', count(*), coalesce(sum(quantity), 0)::BIGINT, coalesce(sum(abs(transaction_value)), 0)
FROM final_clean_dataset
UNION ALL
SELECT 'top_region_per_sku', count(*), coalesce(sum(quantity), 0)::BIGINT, NULL FROM leaders
UNION ALL
SELECT 'most_profitable_brands', count(*), NULL, coalesce(sum(abs(revenue)), 0) FROM revenues
UNION ALL
SELECT 'two_most_profitable_brands', count(*), NULL, coalesce(sum(abs(revenue)), 0)
FROM (SELECT * FROM revenues ORDER BY revenue DESC LIMIT 2)
UNION ALL
SELECT 'ending_inventory', count(DISTINCT sku), coalesce(sum(quantity), 0)::BIGINT, NULL
FROM final_clean_dataset JOIN watch_list USING (sku)
WHERE timestamp < TIMESTAMP '2025-02-01'
