-- The four fields of each complete entry, as text.
SELECT file_name, fields[1] AS timestamp, fields[2] AS message_type, fields[3] AS trace_id,
       array_to_string(fields[4:], ' | ') AS details
FROM (SELECT file_name, string_split(entry, ' | ') AS fields FROM cleaned_entries)
WHERE len(fields) >= 4
