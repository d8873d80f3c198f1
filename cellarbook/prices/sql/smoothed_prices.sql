-- Each quote against all quotes of its SKU so far.
SELECT sku, price_time, price, sum(weight * earlier_price) / sum(weight) AS smoothed_price
FROM (
    SELECT q.*, e.price AS earlier_price,
           pow(0.5, (epoch_us(q.price_time) - epoch_us(e.price_time)) / (168 * 3600e6)) AS weight
    FROM clean_quotes q
    JOIN clean_quotes e ON e.sku = q.sku AND e.price_time <= q.price_time
)
GROUP BY ALL
