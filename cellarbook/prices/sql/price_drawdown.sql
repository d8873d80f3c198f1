-- The quote of each SKU that lies furthest below the peak before it.
WITH troughs AS (
    SELECT *
    FROM (SELECT *, max(price) OVER (PARTITION BY sku ORDER BY price_time) AS peak FROM clean_quotes)
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY price / peak, price_time) = 1
)
SELECT sku,
       (SELECT min(q.price_time) FROM clean_quotes q WHERE q.sku = t.sku AND q.price = t.peak) AS peak_time,
       peak AS peak_price, price_time AS trough_time, price AS trough_price, price / peak AS trough_ratio,
       (SELECT min(q.price_time) FROM clean_quotes q
        WHERE q.sku = t.sku AND q.price_time > t.price_time AND q.price >= t.peak)
           AS recovered_time
FROM troughs t
