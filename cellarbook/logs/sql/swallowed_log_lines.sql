-- Lines that look like entries but start none, with the entry above them.
WITH typed AS (
    SELECT line_no,
           regexp_extract(line, '^[ \t\x{FEFF}]*\d{4}-\d\d-\d\d \d\d:\d\d:\d\d \| ([A-Z_]+) \|', 1) AS line_type,
           regexp_matches(line, '^\d') AND line_type IN ('ORDER', 'RESULT', 'TRANSACTION', 'RESPONSE') AS starts_entry
    FROM merged_log
)
SELECT l.line_no, l.line_type, h.line_no AS host_line_no, h.line_type AS host_type
FROM (SELECT * FROM typed WHERE line_type <> '' AND NOT starts_entry) l
ASOF LEFT JOIN (SELECT * FROM typed WHERE starts_entry) h ON l.line_no > h.line_no
