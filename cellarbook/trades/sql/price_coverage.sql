-- Trades per quarter by the state of their quote.
SELECT quarter,
       CASE WHEN price_time IS NULL THEN 'no_quote'
            WHEN NOT coalesce(isfinite(market_price) AND market_price > 0, false) THEN 'bad_price'
            WHEN timestamp > price_time + INTERVAL 168 HOUR THEN 'stale'
            ELSE 'fresh'
       END AS status,
       count(*) AS n_trades,
       count(DISTINCT sku) AS n_skus,
       sum(abs(quantity))::BIGINT AS units,
       max(epoch_us(timestamp) - epoch_us(price_time)) / 1e6 AS max_age_seconds
FROM quarterly_priced_trades
WHERE timestamp IS NOT NULL
GROUP BY ALL
