-- Each entry's lines, with the number of the first and the file that holds its first character.
WITH placed AS (
    SELECT line_no, line,
           (sum(length(line) + 1) OVER (ORDER BY line_no) - length(line) - 1)::BIGINT AS start,
           count(*) FILTER (regexp_matches(line,
                                           '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d \| (ORDER|RESULT|TRANSACTION|RESPONSE) \|'))
               OVER (ORDER BY line_no) AS entry_no
    FROM merged_log
), entries AS (
    SELECT min(line_no) AS line_no, min(start) AS start, string_agg(line, chr(10) ORDER BY line_no) AS entry
    FROM placed
    WHERE entry_no > 0
    GROUP BY entry_no
)
SELECT e.line_no, f.file_name, rtrim(e.entry, chr(10)) AS entry
FROM entries e
ASOF JOIN (SELECT * FROM chained_files WHERE text <> '') f ON e.start >= f.start
