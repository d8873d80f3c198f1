-- How often, in what lots and in which direction each SKU with at least five trades is traded.
SELECT sku, count(*) AS n_trades, avg(abs(quantity)) AS mean_units, avg((action = 'sell')::INT) AS sell_share
FROM executed_trades
GROUP BY sku
HAVING count(*) >= 5
