SELECT file_path, replace(replace(file_text, 'not-a-real-pass', '*******'), 'dummy.key+01', '*******') AS masked_text,
       coalesce(len(string_split(file_text, 'not-a-real-pass'))
                + len(string_split(file_text, 'dummy.key+01')) - 2, 0)::INT AS masked_count
FROM landing_files
WHERE file_kind IN ('notes', 'other')
