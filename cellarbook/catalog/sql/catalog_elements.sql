-- The elements of the catalog deliveries that are JSON arrays of objects.
WITH parsed AS (
    SELECT file_name, received_at,
           CASE WHEN json_valid(content) THEN
               CASE WHEN json_type(content) = 'ARRAY' THEN json_extract(content, '$[*]') END
           END AS elements
    FROM catalog_files
)
SELECT file_name, received_at, generate_subscripts(elements, 1)::INT AS position, unnest(elements) AS element
FROM parsed
WHERE len([e FOR e IN elements IF json_type(e) IS DISTINCT FROM 'OBJECT']) = 0
