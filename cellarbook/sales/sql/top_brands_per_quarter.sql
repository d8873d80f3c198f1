-- The two leading brands of each quarter.
SELECT quarter, row_number() OVER (PARTITION BY quarter ORDER BY revenue DESC, brand_id) AS rank, brand_id, brand_name,
       n_skus, revenue,
       revenue / nullif(sum(revenue) OVER (PARTITION BY quarter), 0) AS revenue_share
FROM (
    SELECT quarter, brand_id, min(brand_name) AS brand_name, count(DISTINCT sku) AS n_skus,
           coalesce(sum(transaction_value), 0) AS revenue
    FROM enriched_trades
    WHERE action = 'sell' AND quarter IS NOT NULL AND brand_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 2
