-- Runs of negative days, told apart by the number of other days before them.
WITH marked AS (
    SELECT *, count(*) FILTER (position >= 0) OVER by_day AS spell, lead(day) OVER by_day AS next_day
    FROM daily_positions
    WINDOW by_day AS (PARTITION BY sku ORDER BY day)
)
SELECT sku, min(day) AS start_day, list(next_day ORDER BY day)[-1] AS end_day, min(position) AS lowest_position,
       first(day ORDER BY position, day) AS lowest_day, count(*) AS n_trading_days
FROM marked
WHERE position < 0
GROUP BY sku, spell
