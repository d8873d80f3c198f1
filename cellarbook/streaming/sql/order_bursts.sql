-- Runs of timely orders with no pause of 30 minutes.
WITH marked AS (
    SELECT *, timestamp >= lag(timestamp) OVER (PARTITION BY sku ORDER BY timestamp) + INTERVAL 30 MINUTE
               AS follows_pause
    FROM timely_orders
)
SELECT sku, min(timestamp) AS first_time, max(timestamp) AS last_time, count(*) AS n_orders,
       sum(quantity)::BIGINT AS net_quantity
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY sku ORDER BY timestamp) AS burst FROM marked)
GROUP BY sku, burst
HAVING count(*) >= 2
