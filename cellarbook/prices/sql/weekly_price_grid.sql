-- Every week of every SKU, with the last quote before the week's end.
WITH weeks AS (
    SELECT sku, unnest(generate_series(date_trunc('week', min(price_time)), (SELECT max(price_time) FROM clean_quotes),
                                       INTERVAL 7 DAY)) AS monday
    FROM clean_quotes
    GROUP BY sku
)
SELECT w.sku, w.monday::DATE AS week_start, q.price_time, q.price,
       (SELECT count(*) FROM clean_quotes c
        WHERE c.sku = w.sku AND date_trunc('week', c.price_time) = w.monday) AS n_quotes
FROM weeks w
ASOF JOIN clean_quotes q ON q.sku = w.sku AND w.monday + INTERVAL 7 DAY > q.price_time
