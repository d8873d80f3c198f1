-- Every month of every SKU, with the trades and the last clean quote before its end.
WITH months AS (
    SELECT sku, unnest(generate_series(date_trunc('month', min(timestamp)),
                                       (SELECT max(timestamp) FROM executed_trades), INTERVAL 1 MONTH))
               AS first_day
    FROM executed_trades
    GROUP BY sku
), balances AS (
    SELECT m.sku, m.first_day, sum(t.quantity)::BIGINT AS position
    FROM months m
    JOIN executed_trades t ON t.sku = m.sku AND t.timestamp < m.first_day + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT b.sku, b.first_day::DATE AS month_start, b.position, q.price_time, q.price,
       b.position * q.price AS inventory_value
FROM balances b
ASOF LEFT JOIN clean_quotes q ON q.sku = b.sku AND b.first_day + INTERVAL 1 MONTH > q.price_time
