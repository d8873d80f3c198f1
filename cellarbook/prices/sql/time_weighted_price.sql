-- Each quote's period, cut into months.
WITH periods AS (
    SELECT *, coalesce(lead(price_time) OVER (PARTITION BY sku ORDER BY price_time),
                       date_trunc('month', max(price_time) OVER ()) + INTERVAL 1 MONTH) AS until
    FROM clean_quotes
), pieces AS (
    SELECT *, (epoch_us(least(until, first_day + INTERVAL 1 MONTH)) - epoch_us(greatest(price_time, first_day))) / 1e6
               AS duration
    FROM (SELECT *, unnest(range(date_trunc('month', price_time), until, INTERVAL 1 MONTH)) AS first_day FROM periods)
)
SELECT sku, first_day::DATE AS month_start, sum(duration) AS covered_seconds,
       sum(price * duration) / sum(duration) AS mean_price
FROM pieces
GROUP BY ALL
