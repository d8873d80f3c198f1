-- Each trade of the text log with its two entries, its catalog row and the file that first brought its quote.
WITH quotes AS (
    SELECT * FROM price_rows
    WHERE sku IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sku, timestamp ORDER BY quote_id DESC, price_usd DESC NULLS LAST, received_at, file_name) = 1
)
SELECT o.line_no AS order_line, c.line_no AS confirmation_line, p.id AS product_id,
       o.timestamp, o.trace_id, o.sku, o.quantity, q.price_usd AS market_price,
       o.file_name AS order_file, c.file_name AS confirmation_file, q.quote_id, q.file_name AS price_file
FROM log_orders o
ASOF LEFT JOIN quotes q ON q.sku = o.sku AND o.timestamp >= q.timestamp
JOIN numbered_records c ON c.trace_id = o.trace_id AND c.message_type = 'TRANSACTION'
LEFT JOIN sku_catalog p ON p.sku = o.sku
