-- The last record of each location. Needs landed_lines.
locations AS (
    SELECT f[1] AS location_id, f[2] AS name, f[3] AS city,
           try_cast(f[5] AS DOUBLE) AS longitude, try_cast(f[6] AS DOUBLE) AS latitude,
           coalesce(isfinite(longitude) AND isfinite(latitude), false) AS has_point
    FROM csv_records
    WHERE file_kind = 'location' AND f[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY file_path DESC, line_nbr DESC) = 1
),
