WITH RECURSIVE
-- include: landed_lines
-- include: policy_documents
template_fields AS (
    SELECT DISTINCT string_split(regexp_replace(f[1], '\([^)]*\)', '', 'g'), '.') AS path,
           array_to_string(path[:-2], '_') AS table_name, path[-1] AS field_name, lower(f[2]) AS kind
    FROM csv_records WHERE file_kind = 'template' AND f[1] NOT LIKE '%CONTROL%'
),
table_rows AS (
    SELECT 'product' AS table_name, id AS row_id, NULL::VARCHAR AS parent_row_id, j
    FROM policy_documents WHERE file_kind = 'product'
    UNION ALL
    SELECT table_name || '_' || name, row_id || '/' || n, row_id, element
    FROM table_rows, unnest(json_keys(j)) AS names(name),
         unnest(json_extract(j -> name, '$[*]')) WITH ORDINALITY AS elements(element, n)
)
SELECT table_name, row_id, field_name, parent_row_id,
       CASE WHEN kind = 'boolean' AND json_type(j, field_name) = 'BOOLEAN' THEN upper((j ->> field_name)[1])
            WHEN kind IN ('string', 'text') AND json_type(j, field_name) = 'VARCHAR' THEN j ->> field_name
       END AS text_value,
       CASE WHEN kind = 'double' THEN try_cast((j -> field_name)::VARCHAR AS DOUBLE) END AS number_value
FROM table_rows JOIN template_fields USING (table_name)
