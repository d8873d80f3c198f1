-- The readable orders of the text log, with where their entries start.
SELECT line_no, file_name, timestamp, trace_id, sku,
       try_cast(bottles AS BIGINT) * CASE action WHEN 'buy' THEN -1 ELSE 1 END AS quantity
FROM (
    SELECT *, unnest(regexp_extract(details, '(buy|sell)[\t-\r\x{85}\pZ]+([^\t-\r\x{85}\pZ]+)[\t-\r\x{85}\pZ]+([0-9]+)',
                                    ['action', 'sku', 'bottles']))
    FROM numbered_records
    WHERE message_type = 'ORDER'
)
WHERE quantity IS NOT NULL
