-- The sells of 2024 up to ISO week 21, by their dates.
SELECT * FROM bare_trades
WHERE action = 'sell'
  AND (timestamp::DATE BETWEEN '2024-01-01' AND '2024-05-26' OR timestamp::DATE BETWEEN '2024-12-30' AND '2024-12-31')
