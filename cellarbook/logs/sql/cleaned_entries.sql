-- Entries without white space at their ends, on one line.
SELECT file_name, replace(regexp_replace(entry, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+\z', '', 'g'), chr(10), ' ')
           AS entry
FROM raw_entries
