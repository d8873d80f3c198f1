-- Each trade's clean price against the one a week later, summed per SKU and quarter.
SELECT t.sku, year(t.timestamp) || 'Q' || quarter(t.timestamp) AS quarter,
       count(*) AS n_trades,
       sum(abs(t.quantity) * now.price) AS traded_value,
       sum(t.quantity * (now.price - later.price)) AS markout
FROM executed_trades t
ASOF JOIN clean_quotes now ON now.sku = t.sku AND t.timestamp >= now.price_time
ASOF JOIN clean_quotes later ON later.sku = t.sku AND t.timestamp + INTERVAL 7 DAY >= later.price_time
WHERE t.timestamp + INTERVAL 7 DAY <= (SELECT max(price_time) FROM clean_quotes)
GROUP BY ALL
