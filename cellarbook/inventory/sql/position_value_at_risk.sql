-- The worst and third worst of 52 weekly losses on the positions at the cutoff, per brand and in total.
WITH held AS (
    SELECT sku, sum(quantity) AS position FROM executed_trades
    WHERE timestamp < TIMESTAMP '2025-02-01' GROUP BY sku HAVING position <> 0
), marks AS (
    SELECT h.*, q.price
    FROM (SELECT *, TIMESTAMP '2025-02-01' - to_weeks(week::INT) AS moment FROM held, range(53) weeks(week)) h
    ASOF LEFT JOIN clean_quotes q ON q.sku = h.sku AND h.moment > q.price_time
), losses AS (
    SELECT (SELECT first(brand_id ORDER BY id DESC) FROM sku_catalog c WHERE c.sku = e.sku) AS brand_id, e.week,
           n.position * n.price AS exposure, coalesce(exposure * (e.price / s.price - 1), 0) AS loss
    FROM marks e
    JOIN marks s ON s.sku = e.sku AND s.week = e.week + 1
    JOIN marks n ON n.sku = e.sku AND n.week = 0 AND n.price IS NOT NULL
), summed AS (
    SELECT 'brand' AS level, brand_id, count(*) AS n, sum(abs(exposure)) AS gross, sum(loss) AS loss
    FROM losses GROUP BY brand_id, week
    UNION ALL
    SELECT 'total', NULL, count(*), sum(abs(exposure)), sum(loss) FROM losses GROUP BY week
)
SELECT level, brand_id, max(n) AS n_skus, max(gross) AS gross_exposure, max(loss) AS worst_loss,
       list(loss ORDER BY loss DESC)[3] AS value_at_risk
FROM summed
GROUP BY ALL
