-- Size, cuts, gaps, copies and late arrivals per log file.
WITH files AS (
    SELECT *, regexp_extract(file_name, '[0-9]+')::BIGINT AS file_no
    FROM log_files
    WHERE regexp_full_match(file_name, 'log_[0-9]{1,18}\.txt')
)
SELECT file_name, file_no,
       length(content) AS n_chars,
       len(regexp_extract_all(content, '\r\n|\r|\n')) AS n_line_breaks,
       regexp_matches(content, '[^\r\n]\z') AS ends_mid_line,
       greatest(coalesce(file_no - lag(file_no) OVER in_order - 1, 0), 0) AS missing_before,
       CASE WHEN content <> '' THEN
           nullif(first_value(file_name) OVER (PARTITION BY content ORDER BY file_no, file_name), file_name)
       END AS copy_of,
       coalesce(min(received_at) OVER (in_order ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) < received_at, false)
           AS arrived_late
FROM files
WINDOW in_order AS (ORDER BY file_no, file_name)
