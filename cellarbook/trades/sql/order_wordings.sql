-- Each ORDER message with the action, SKU and number that it spells out, as text.
SELECT ts AS timestamp, trace_id, details, received_at,
       nullif(found.action, '') AS action, nullif(found.sku, '') AS sku, nullif(found.bottles, '') AS bottles
FROM (
    SELECT *, regexp_extract(details, '(buy|sell)[\t-\r\x{85}\pZ]+([^\t-\r\x{85}\pZ]+)[\t-\r\x{85}\pZ]+([0-9]+)',
                             ['action', 'sku', 'bottles']) AS found
    FROM log_messages
    WHERE message_type = 'ORDER'
)
