-- The rows at each stage of the batch job.
WITH sells AS (SELECT * FROM final_clean_dataset WHERE action = 'sell' AND year = 2024 AND week <= 21)
SELECT 'log_files' AS stage, count(*) AS n FROM chained_files
UNION ALL SELECT 'entries', count(*) FROM raw_entries
UNION ALL SELECT 'records', count(*) FROM log_records
UNION ALL SELECT 'price_files', count(DISTINCT file_name) FROM price_rows
UNION ALL SELECT 'quotes', count(*) FROM market_data
UNION ALL SELECT 'clean_rows', count(*) FROM final_clean_dataset
UNION ALL SELECT 'early_2024_sells', count(*) FROM sells
UNION ALL SELECT 'brand_groups', count(DISTINCT (brand_id, brand_name, sku)) FROM sells
WHERE brand_id IS NOT NULL AND brand_name IS NOT NULL
UNION ALL SELECT 'before_cutoff', count(*) FROM final_clean_dataset WHERE timestamp < TIMESTAMP '2025-02-01'
