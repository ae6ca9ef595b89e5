-- The last record of each policy and product. Needs landed_lines.
policy_documents AS (
    SELECT file_kind, j ->> (file_kind || '_id') AS id, j
    FROM json_records
    WHERE file_kind IN ('policy', 'product') AND json_type(j, file_kind || '_id') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY file_kind, id ORDER BY file_path DESC, line_nbr DESC) = 1
),
