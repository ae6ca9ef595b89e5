WITH
-- include: measure_fields
points AS (
    SELECT device_id, ts::DATE AS bucket_date, ts, number_value AS v,
           row_number() OVER (PARTITION BY device_id, ts::DATE ORDER BY ts, reading_id) - 1 AS pos
    FROM measure_fields
    WHERE field_name = 'air_temp' AND field_type = 'number'
)
SELECT device_id, bucket_date, count(*) AS point_count, sum(v) AS total_value,
       min(v) AS min_value,
       first(pos ORDER BY v, pos) AS min_pos, first(ts ORDER BY v, pos) AS min_ts,
       max(v) AS max_value,
       first(pos ORDER BY v DESC, pos) AS max_pos, first(ts ORDER BY v DESC, pos) AS max_ts,
       first(v ORDER BY pos DESC) AS last_point_value
FROM points
GROUP BY device_id, bucket_date
