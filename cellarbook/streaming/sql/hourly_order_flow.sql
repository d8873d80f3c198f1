-- Timely orders per SKU and hour.
SELECT sku, date_trunc('hour', timestamp) AS hour_start, count(*) AS n_orders,
       coalesce(sum(-quantity) FILTER (action = 'buy'), 0)::BIGINT AS units_bought,
       coalesce(sum(quantity) FILTER (action = 'sell'), 0)::BIGINT AS units_sold
FROM timely_orders
GROUP BY ALL
