-- The typed feed lines and catalog records. Needs landed_lines.
feed_fields AS (
    SELECT file_kind, file_path, line_nbr, string_split(line, ',') AS f,
           list_transform(f, lambda v: try_cast(regexp_extract(v, '^[+-]?[0-9]+$') AS INT)) AS ints,
           list_transform(f, lambda v: try_cast(regexp_extract(v, '^\d{4}-\d\d-\d\d$') AS DATE)) AS dates
    FROM landed_lines
    WHERE file_kind IN ('sku_rank', 'market_segment') AND regexp_full_match(f[1], '[0-9]+')
),
rank_lines AS (
    SELECT * FROM (
        SELECT file_path, line_nbr, f[1] AS card_nbr, f[2] AS rank_type_cd, ints[3] AS sku_nbr,
               ints[4] AS sku_rank_nbr,
               try_cast(regexp_extract(f[5], '^[0-9.eE+-]+$') AS DOUBLE) AS sku_rank_score,
               try_strptime(regexp_extract(f[6], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
                            '%Y-%m-%d %H:%M:%S') AS create_dttm
        FROM feed_fields WHERE file_kind = 'sku_rank' AND len(f) = 6
    ) WHERE COLUMNS(*) IS NOT NULL
),
segment_lines AS (
    SELECT * FROM (
        SELECT file_path, line_nbr, f[1] AS card_nbr, f[2] AS market_cd, ints[3] AS seg_id,
               dates[4] AS ad_dt, dates[6] AS latest_purch_dt, dates[7] AS earliest_purch_dt,
               CASE WHEN f[8] = '' THEN 0 ELSE ints[8] END AS home_store_nbr, f[9] AS tgt_geo_mkt_cd
        FROM feed_fields WHERE file_kind = 'market_segment' AND len(f) = 9
    ) WHERE COLUMNS(*) IS NOT NULL
),
last_segments AS (
    SELECT * FROM segment_lines
    QUALIFY row_number() OVER (PARTITION BY card_nbr ORDER BY file_path DESC, line_nbr DESC) = 1
),
catalog_records AS (
    SELECT file_path, line_nbr, try_cast(regexp_extract(f[1], '^[+-]?[0-9]+$') AS INT) AS sku_nbr,
           f[2] AS product_name, f[3] AS model_number, f[5] AS gender, f[6] AS size,
           try_cast(regexp_extract(f[7], '^[0-9.eE+-]+$') AS DOUBLE) AS price
    FROM csv_records WHERE file_kind = 'catalog'
),
products AS (
    SELECT * FROM catalog_records WHERE sku_nbr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku_nbr ORDER BY file_path DESC, line_nbr DESC) = 1
),
