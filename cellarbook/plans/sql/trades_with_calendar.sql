-- Each trade with its year, quarter and ISO week.
SELECT *, year(timestamp)::INT AS year, year(timestamp) || 'Q' || quarter(timestamp) AS quarter,
       weekofyear(timestamp)::INT AS week
FROM bare_trades
