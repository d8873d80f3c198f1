-- The chained text, split at every line feed but a final one.
WITH whole AS (
    SELECT string_split(regexp_replace(string_agg(text, '' ORDER BY file_no, file_name), '\n\z', ''), chr(10)) AS lines
    FROM chained_files
)
SELECT generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM whole
