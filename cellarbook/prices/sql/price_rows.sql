-- The rows of both price tables with typed times and SKUs, unreadable times included.
WITH united AS (
    SELECT quote_id, ts AS timestamp, price_usd, NULL::VARCHAR AS venue, file_name, received_at,
           false AS is_late, false AS is_unreadable
    FROM market_prices
    UNION ALL
    SELECT quote_id,
           CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
               AND ts >= '0001'
                THEN try_cast(ts AS TIMESTAMP)
           END AS parsed,
           price_usd, venue, file_name, received_at, true, ts IS NOT NULL AND parsed IS NULL
    FROM late_prices
)
SELECT * REPLACE (CASE WHEN NOT isnan(price_usd) THEN price_usd END AS price_usd),
       CASE WHEN regexp_matches(quote_id, '-[0-9]+\z') THEN regexp_replace(quote_id, '-[0-9]+\z', '') END AS sku
FROM united
