WITH split AS (SELECT *, string_split(file_path, '/') AS path_segments FROM landing_files)
SELECT file_path, path_segments[-1] AS file_name, regexp_replace(file_path, '/?[^/]*$', '') AS folder,
       path_segments, (len(path_segments) - 1)::INT AS depth, strlen(file_text) / 1000 AS size_kb, modified_at
FROM split
WHERE file_name NOT LIKE '.%'
