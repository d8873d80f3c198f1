-- Every week of every brand, from its first sale to its last.
WITH sells AS (
    SELECT *, date_trunc('week', timestamp)::DATE AS week_start
    FROM enriched_trades
    WHERE action = 'sell' AND timestamp IS NOT NULL AND brand_id IS NOT NULL
), weeks AS (
    SELECT brand_id, week_start, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(transaction_value), 0) AS revenue
    FROM (SELECT brand_id, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
          FROM sells GROUP BY brand_id)
    LEFT JOIN sells USING (brand_id, week_start)
    GROUP BY ALL
)
SELECT w.*,
       (SELECT sum(e.revenue) FROM weeks e
        WHERE e.brand_id = w.brand_id AND e.week_start BETWEEN w.week_start - 21 AND w.week_start)
           AS revenue_4_weeks,
       (SELECT e.revenue FROM weeks e
        WHERE e.brand_id = w.brand_id AND e.week_start = w.week_start - 364) AS revenue_year_before
FROM weeks w
