-- Each priced trade with its calendar quarter.
SELECT *, year(timestamp) || 'Q' || quarter(timestamp) AS quarter FROM priced_trades
