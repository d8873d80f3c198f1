-- The moving average, step by step.
WITH RECURSIVE steps AS (
    SELECT sku, timestamp, market_price AS p, sum(quantity)::BIGINT AS q,
           row_number() OVER (PARTITION BY sku ORDER BY timestamp) AS n
    FROM priced_trades
    WHERE isfinite(market_price) AND market_price > 0
    GROUP BY sku, timestamp, market_price
), walk AS (
    SELECT sku, n, timestamp, q AS held, CASE WHEN q <> 0 THEN p END AS average FROM steps WHERE n = 1
    UNION ALL
    SELECT s.sku, s.n, s.timestamp, w.held + q,
           CASE WHEN w.held + q = 0 THEN NULL
                WHEN sign(w.held) <> sign(w.held + q) THEN p
                WHEN abs(w.held + q) > abs(w.held) THEN (w.held * w.average + q * p) / (w.held + q)
                ELSE w.average
           END
    FROM walk w JOIN steps s ON s.sku = w.sku AND s.n = w.n + 1
)
SELECT sku, date_trunc('month', timestamp)::DATE AS month_start, held AS position, average AS average_price
FROM walk
QUALIFY n = max(n) OVER (PARTITION BY sku, month_start)
