-- Messages and their lag per type and hour of arrival.
SELECT date_trunc('hour', received_at) AS hour_start, message_type,
       count(*) AS n_messages,
       count(*) - count(ts) AS n_undated,
       count(*) FILTER (received_at > ts + INTERVAL 5 MINUTE) AS n_delayed,
       max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_lag_seconds
FROM log_messages
GROUP BY ALL
