-- Revenue per brand and SKU up to week 21 of 2024.
SELECT brand_id, brand_name, sku, coalesce(sum(transaction_value), 0) AS transaction_value
FROM enriched_trades
WHERE action = 'sell' AND year = 2024 AND week <= 21 AND brand_id IS NOT NULL AND brand_name IS NOT NULL
GROUP BY ALL
