-- All trades of each SKU.
SELECT sku, count(*) AS n_trades, sum(quantity)::BIGINT AS inventory, max(timestamp) AS last_trade_time
FROM executed_trades
GROUP BY sku
