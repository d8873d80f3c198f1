-- The correlation of monthly log returns for each two SKUs of a brand.
WITH closes AS (
    SELECT sku, date_trunc('month', price_time) AS first_day, arg_max(price, price_time) AS price FROM clean_quotes
    GROUP BY ALL
), changes AS (
    SELECT p.brand_id, c.sku, c.first_day, ln(c.price / earlier.price) AS change
    FROM closes c
    JOIN closes earlier ON earlier.sku = c.sku AND earlier.first_day + INTERVAL 1 MONTH = c.first_day
    JOIN (SELECT * FROM sku_catalog QUALIFY id = max(id) OVER (PARTITION BY sku)) p ON p.sku = c.sku
)
SELECT a.brand_id, a.sku AS sku_a, b.sku AS sku_b, count(*) AS n_months,
       CASE WHEN count(DISTINCT a.change) > 1
           AND count(DISTINCT b.change) > 1 THEN corr(a.change, b.change) END AS correlation
FROM changes a
JOIN changes b ON b.brand_id = a.brand_id AND b.first_day = a.first_day AND a.sku < b.sku
GROUP BY a.brand_id, a.sku, b.sku
HAVING count(*) >= 8
