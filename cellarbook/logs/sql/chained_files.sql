-- Each log file's text, with the line feed that chaining puts before it and its offset in the whole.
WITH prefixed AS (
    SELECT file_name, file_no,
           CASE WHEN coalesce(lag(CASE WHEN text <> '' THEN ends_with(text, chr(10)) END IGNORE NULLS)
                                  OVER (ORDER BY file_no, file_name), true)
                THEN chr(10) ELSE '' END || text AS text
    FROM log_file_texts
)
SELECT *, (sum(length(text)) OVER (ORDER BY file_no, file_name) - length(text))::BIGINT AS start
FROM prefixed
