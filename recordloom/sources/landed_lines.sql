-- The non-empty lines of the landed files, and the CSV fields or JSON object on each.
landed_lines AS (
    SELECT file_kind, file_path, line_nbr, line
    FROM landing_files,
         unnest(list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda l: l <> ''))
             WITH ORDINALITY AS lines(line, line_nbr)
),
csv_records AS NOT MATERIALIZED (
    SELECT file_kind, file_path, line_nbr,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda v: nullif(CASE WHEN v LIKE '"%"' THEN replace(v[2:-2], '""', '"') ELSE v END, '')
           ) AS f
    FROM landed_lines
    WHERE line_nbr > 1
),
json_records AS NOT MATERIALIZED (
    SELECT file_kind, file_path, line_nbr, try_cast(line AS JSON) AS j
    FROM landed_lines
    WHERE json_type(try_cast(line AS JSON)) = 'OBJECT'
),
