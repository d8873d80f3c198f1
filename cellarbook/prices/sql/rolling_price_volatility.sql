-- Each bar against the bars of its last 30 days.
SELECT b.sku, b.day, count(*) AS n_days, avg(e.close_price) AS mean_close,
       stddev_samp(ln(e.close_price / e.previous_close)) AS volatility
FROM daily_price_bars b
JOIN daily_price_bars e ON e.sku = b.sku AND e.day BETWEEN b.day - 29 AND b.day
GROUP BY ALL
