-- Neighbouring message times more than 30 minutes apart.
SELECT ts AS silent_from, lead(ts) OVER (ORDER BY ts) AS silent_until,
       (epoch_us(silent_until) - epoch_us(ts)) / 1e6 AS seconds
FROM (SELECT DISTINCT ts FROM log_messages WHERE ts IS NOT NULL)
QUALIFY seconds > 1800
