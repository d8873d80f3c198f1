-- Flawed, repeated and contradicting rows per file.
WITH checked AS (
    SELECT *, coalesce(isfinite(price_usd) AND price_usd > 0, false) AS has_price,
           has_price AND sku IS NOT NULL AND timestamp IS NOT NULL AS is_sound
    FROM price_rows
), compared AS (
    SELECT *, count(DISTINCT price_usd) OVER (PARTITION BY is_sound, sku, timestamp) AS n_prices FROM checked
)
SELECT file_name,
       count(*) AS n_rows,
       count(*) FILTER (sku IS NULL) AS n_bad_id,
       count(*) FILTER (timestamp IS NULL) AS n_bad_time,
       count(*) FILTER (NOT has_price) AS n_bad_price,
       count(*) FILTER (is_sound) - count(DISTINCT (quote_id, timestamp, price_usd)) FILTER (is_sound) AS n_repeats,
       count(*) FILTER (is_sound AND n_prices > 1) AS n_conflicts
FROM compared
GROUP BY file_name
