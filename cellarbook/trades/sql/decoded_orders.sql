-- Each ORDER message with its signed quantity. An unreadable one has nulls.
SELECT timestamp, trace_id, details, received_at,
       CASE WHEN n IS NOT NULL THEN action END AS action,
       CASE WHEN n IS NOT NULL THEN sku END AS sku,
       CASE action WHEN 'buy' THEN -n ELSE n END AS quantity
FROM (SELECT *, try_cast(bottles AS BIGINT) AS n FROM order_wordings)
