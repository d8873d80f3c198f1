-- Units per SKU and trading day, with the running balance.
SELECT sku, day, units_bought, units_sold,
       (sum(units_sold - units_bought) OVER (PARTITION BY sku ORDER BY day))::BIGINT AS position
FROM (
    SELECT sku, timestamp::DATE AS day,
           coalesce(sum(-quantity) FILTER (action = 'buy'), 0)::BIGINT AS units_bought,
           coalesce(sum(quantity) FILTER (action = 'sell'), 0)::BIGINT AS units_sold
    FROM executed_trades
    WHERE timestamp IS NOT NULL
    GROUP BY ALL
)
