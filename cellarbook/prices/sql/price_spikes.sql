-- Quotes beyond twice or under half the median of their ten neighbours.
SELECT sku, price_time, price, median(price) OVER around AS typical_price, (count(*) OVER around)::INT AS n_neighbours
FROM clean_quotes
WINDOW around AS (PARTITION BY sku ORDER BY price_time ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY n_neighbours >= 4 AND (price > 2 * typical_price OR price < typical_price / 2)
