-- What the rows of both price tables hold, month by month.
SELECT coalesce(strftime(timestamp, '%Y-%m'), 'undated') AS month, count(*) AS n_rows, count(venue) AS n_with_venue,
       count(DISTINCT file_name) AS n_source_files, count(DISTINCT sku) AS n_skus,
       min(timestamp) AS first_time, max(timestamp) AS last_time,
       coalesce(sum(price_usd) FILTER (isfinite(price_usd)), 0) AS price_total
FROM price_rows
GROUP BY ALL
