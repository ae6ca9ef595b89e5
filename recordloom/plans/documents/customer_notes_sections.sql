WITH note_lines AS (
    SELECT file_path, n, line, contains(line, '#' || repeat('-', 33)) AS is_ruler,
           (sum(is_ruler::INT) OVER (PARTITION BY file_path ORDER BY n))::INT AS section_nbr
    FROM landing_files, unnest(regexp_split_to_array(file_text, '\r?\n')) WITH ORDINALITY AS lines(line, n)
    WHERE file_kind = 'notes'
),
marked AS (
    SELECT *, section_nbr > 0 AND row_number() OVER section BETWEEN 2 AND 4
              AND bool_and(is_ruler OR line LIKE '# %') OVER section AS is_header,
           list_transform(string_split(regexp_extract(line, '\d+/\d+/\d+'), '/'),
                          lambda part: try_cast(part AS INT)) AS mdy
    FROM note_lines
    WINDOW section AS (PARTITION BY file_path, section_nbr ORDER BY n)
),
dated AS (
    SELECT *, CASE WHEN mdy[3] < 100 THEN mdy[3] + 2000 WHEN mdy[3] <= 9999 THEN mdy[3] END AS full_year,
           try(make_date(full_year, mdy[1], mdy[2])) + TIME '11:59:00' AS line_date
    FROM marked
)
SELECT file_path, section_nbr, string_split(file_path, '/')[2] AS customer_name,
       coalesce(string_agg(regexp_replace(line, '\s+$', ''), ' | ' ORDER BY n) FILTER (is_header),
                'Generic Meeting') AS subject,
       last(line_date ORDER BY n) FILTER (is_header AND line_date IS NOT NULL) AS note_date,
       regexp_replace(coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (NOT is_header AND NOT is_ruler), ''),
                      '^\s+|\s+$', '', 'g') AS body
FROM dated
GROUP BY file_path, section_nbr
HAVING section_nbr > 0 OR body <> ''
