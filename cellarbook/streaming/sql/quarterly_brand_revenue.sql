-- Sales per quarter and spelling of a brand.
SELECT quarter, brand_id, brand_name,
       count(*) AS n_trades, sum(quantity)::BIGINT AS units, coalesce(sum(transaction_value), 0) AS revenue
FROM enriched_trades
WHERE action = 'sell' AND quarter IS NOT NULL AND brand_id IS NOT NULL AND brand_name IS NOT NULL
GROUP BY ALL
