-- Each SKU's quarter beside its previous one, summed per brand.
WITH sales AS (
    SELECT brand_id, sku, date_trunc('quarter', timestamp) AS start,
           sum(quantity) AS units, sum(transaction_value) AS revenue
    FROM enriched_trades
    WHERE action = 'sell' AND brand_id IS NOT NULL AND isfinite(transaction_value) AND transaction_value > 0
    GROUP BY ALL
)
SELECT brand_id, year(start) || 'Q' || quarter(start) AS quarter,
       coalesce(sum(old.revenue), 0) AS previous_revenue,
       coalesce(sum((new.units - old.units) * old.revenue / old.units), 0) AS volume_effect,
       coalesce(sum((new.revenue / new.units - old.revenue / old.units) * new.units), 0) AS price_effect,
       coalesce(sum(new.revenue) FILTER (old.revenue IS NULL), 0) AS gained_skus_effect,
       coalesce(sum(-old.revenue) FILTER (new.revenue IS NULL), 0) AS lost_skus_effect,
       coalesce(sum(new.revenue), 0) AS revenue
FROM sales new
FULL JOIN (SELECT * REPLACE (start + INTERVAL 3 MONTH AS start) FROM sales) old USING (brand_id, sku, start)
WHERE start > (SELECT min(start) FROM sales) AND start <= (SELECT max(start) FROM sales)
GROUP BY ALL
