-- All SKUs by revenue, with cumulative shares.
SELECT sku, revenue, row_number() OVER best_first AS rank,
       sum(revenue) OVER best_first / sum(revenue) OVER () AS cumulative_share,
       CASE WHEN (sum(revenue) OVER best_first - revenue) / sum(revenue) OVER () < 0.8 THEN 'A'
            WHEN (sum(revenue) OVER best_first - revenue) / sum(revenue) OVER () < 0.95 THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM (
    SELECT sku, sum(transaction_value) AS revenue
    FROM priced_trades
    WHERE action = 'sell' AND isfinite(transaction_value) AND transaction_value > 0
    GROUP BY sku
)
WINDOW best_first AS (ORDER BY revenue DESC, sku)
