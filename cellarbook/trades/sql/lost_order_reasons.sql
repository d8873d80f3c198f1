-- The last order of each unconfirmed trace, counted and valued per quarter and reason.
WITH lost AS (
    SELECT * FROM parsed_orders
    WHERE status = 'unconfirmed' AND trace_id IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY timestamp DESC, quantity DESC, sku DESC) = 1
), valued AS (
    SELECT year(o.timestamp) || 'Q' || quarter(o.timestamp) AS quarter,
           regexp_replace(t.last_result, '[0-9]+', '#', 'g') AS reason, abs(o.quantity) * q.price AS value
    FROM lost o
    ASOF LEFT JOIN clean_quotes q ON q.sku = o.sku AND o.timestamp >= q.price_time
    JOIN trace_lifecycle t USING (trace_id)
)
SELECT quarter, reason, count(*) AS n_orders, count(*) - count(value) AS n_unpriced,
       coalesce(sum(value), 0) AS lost_value, median(value) AS median_value
FROM valued
GROUP BY ALL
