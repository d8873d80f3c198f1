-- Units sold in the eight weeks from 3 February 2025, for each SKU that sold before.
WITH sells AS (SELECT * FROM executed_trades WHERE action = 'sell')
SELECT w.sku, w.week_start, coalesce(sum(s.quantity), 0)::BIGINT AS actual_units
FROM (
    SELECT DISTINCT sku, DATE '2025-02-03' + 7 * unnest(range(8))::INT AS week_start
    FROM sells
    WHERE timestamp < TIMESTAMP '2025-02-03'
) w
LEFT JOIN sells s ON s.sku = w.sku AND date_trunc('week', s.timestamp) = w.week_start
GROUP BY ALL
