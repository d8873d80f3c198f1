-- The number, name and text of each log file, with LF as the only line break.
SELECT regexp_extract(file_name, '[0-9]+')::BIGINT AS file_no, file_name,
       regexp_replace(content, '\r\n?', chr(10), 'g') AS text
FROM log_files
WHERE regexp_full_match(file_name, 'log_[0-9]{1,18}\.txt')
