-- Runs of equal prices. Within a run, a quote's place in its SKU and its place among equal prices rise together.
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY price_time)
              - row_number() OVER (PARTITION BY sku, market_price ORDER BY price_time) AS run
    FROM prevailing_quotes
)
SELECT sku, min(price_time) AS valid_from,
       lead(min(price_time)) OVER (PARTITION BY sku ORDER BY min(price_time)) AS valid_to,
       market_price, count(*) AS n_quotes
FROM runs
GROUP BY sku, market_price, run
