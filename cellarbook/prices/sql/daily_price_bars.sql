-- Open, high, low and close per SKU and day.
SELECT *, lag(close_price) OVER (PARTITION BY sku ORDER BY day) AS previous_close
FROM (
    SELECT sku, price_time::DATE AS day, arg_min(price, price_time) AS open_price, max(price) AS high_price,
           min(price) AS low_price, arg_max(price, price_time) AS close_price, count(*) AS n_quotes
    FROM clean_quotes
    GROUP BY ALL
)
