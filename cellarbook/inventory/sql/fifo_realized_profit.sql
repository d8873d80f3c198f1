-- Every buy against every sell whose range of unit numbers overlaps its own.
WITH lots AS (
    SELECT *, sum(abs(quantity)) OVER (PARTITION BY sku, action ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS high,
           high - abs(quantity) AS low
    FROM quarterly_priced_trades
    WHERE isfinite(market_price) AND market_price > 0 AND quantity <> 0
), matches AS (
    SELECT b.sku, greatest(b.quarter, s.quarter) AS quarter, least(b.high, s.high) - greatest(b.low, s.low) AS units,
           b.market_price AS buy_price, s.market_price AS sell_price
    FROM lots b
    JOIN lots s ON s.sku = b.sku AND b.action = 'buy' AND s.action = 'sell' AND s.low < b.high AND b.low < s.high
)
SELECT sku, quarter, sum(units)::BIGINT AS matched_units, sum(units * sell_price) AS proceeds,
       sum(units * buy_price) AS cost,
       proceeds - cost AS profit
FROM matches
GROUP BY sku, quarter
