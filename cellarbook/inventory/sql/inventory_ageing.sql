-- What is left of each trade once the other side's units have cancelled the oldest ones.
WITH remains AS (
    SELECT sku, timestamp::DATE AS day, quantity,
           sum(abs(quantity)) OVER (PARTITION BY sku, action ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS own_so_far,
           sum(abs(quantity)) OVER (PARTITION BY sku) - sum(abs(quantity)) OVER (PARTITION BY sku, action)
               AS other_side,
           sign(quantity) * least(abs(quantity), greatest(own_so_far - other_side, 0)) AS units
    FROM executed_trades
    WHERE timestamp < TIMESTAMP '2025-02-01'
)
SELECT sku,
       CASE WHEN DATE '2025-02-01' - day <= 30 THEN '1-30'
            WHEN DATE '2025-02-01' - day <= 90 THEN '31-90'
            WHEN DATE '2025-02-01' - day <= 365 THEN '91-365'
            ELSE '366+'
       END AS age_band,
       sum(units)::BIGINT AS open_units,
       min(day) AS oldest_day
FROM remains
WHERE units <> 0
GROUP BY ALL
