-- The orders of each day that pass each step.
SELECT o.timestamp::DATE AS day,
       count(*) AS n_orders,
       count(*) FILTER (status <> 'unreadable') AS n_readable,
       count(*) FILTER (status = 'confirmed') AS n_confirmed,
       count(*) FILTER (status = 'confirmed' AND is_listed) AS n_listed,
       count(q.market_price) FILTER (status = 'confirmed' AND is_listed) AS n_priced
FROM (SELECT *, sku IN (SELECT code FROM products) AS is_listed FROM parsed_orders WHERE timestamp IS NOT NULL) o
ASOF LEFT JOIN prevailing_quotes q ON q.sku = o.sku AND o.timestamp >= q.price_time
GROUP BY day
