WITH
-- include: landed_lines
usable AS (
    SELECT * FROM json_records WHERE file_kind = 'comm_topic' AND json_type(j, 'taxonomy_identifier') = 'VARCHAR'
)
SELECT j ->> 'taxonomy_identifier' AS message_key, j ->> '_id' AS old_id, j ->> 'type' AS doc_type,
       j ->> 'constituent_identifier' AS constituent_identifier, j ->> 'channel' AS channel,
       try_strptime(j ->> 'activity_at', '%Y-%m-%d %H:%M:%S') AS activity_at,
       coalesce(json_array_length(j -> 'distribution'), 0)::INT AS distribution_count
FROM usable
QUALIFY row_number() OVER (PARTITION BY message_key ORDER BY file_path, line_nbr) = 1
