-- Counts and types of the leaves under each flattened path.
WITH RECURSIVE nodes AS (
    SELECT file_name, received_at, NULL::VARCHAR AS path, element AS node FROM catalog_elements
    UNION ALL
    SELECT file_name, received_at, concat_ws('_', path, name),
           json_extract(node, '/' || replace(replace(name, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(json_keys(node)) AS name FROM nodes)
), leaves AS (
    SELECT *,
           CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN json_type(node) = 'VARCHAR' THEN 'string'
                ELSE lower(json_type(node))
           END AS kind
    FROM nodes
    WHERE json_type(node) <> 'OBJECT'
)
SELECT path,
       count(*) AS n_values,
       count(*) FILTER (kind = 'null') AS n_null,
       string_agg(DISTINCT kind, ',' ORDER BY kind) AS json_types,
       count(DISTINCT file_name) AS n_files,
       min(received_at) AS first_received
FROM leaves
GROUP BY path
