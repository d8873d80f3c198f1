-- The least-squares line of log price, with time counted back from the SKU's last quote.
SELECT sku, count(*) AS n_quotes, exp(regr_slope(ln(price), x)) AS annual_factor,
       exp(regr_intercept(ln(price), x)) AS trend_price
FROM (
    SELECT *, (epoch_us(price_time) - max(epoch_us(price_time)) OVER (PARTITION BY sku)) / (365 * 86400e6) AS x
    FROM clean_quotes
)
GROUP BY sku
HAVING count(*) >= 10 AND max(price_time) >= min(price_time) + INTERVAL 720 HOUR
