-- The typed records, each with the line and the file in which it starts.
SELECT line_no, file_name,
       CASE WHEN try_cast(fields[1] AS TIMESTAMP)::VARCHAR = fields[1] THEN try_cast(fields[1] AS TIMESTAMP) END
           AS timestamp,
       fields[2] AS message_type, fields[3] AS trace_id, array_to_string(fields[4:], ' | ') AS details
FROM (
    SELECT *, string_split(replace(regexp_replace(entry, '[\t-\r\x{85}\pZ]+\z', ''), chr(10), ' '), ' | ') AS fields
    FROM numbered_entries
)
WHERE len(fields) >= 4
