WITH
-- include: measure_fields
points AS (SELECT * FROM measure_fields WHERE field_name = 'power' AND field_type = 'number')
SELECT device_id, list_sort(list(DISTINCT number_value)) AS data_points, count(*) AS point_count,
       max(ts) AS last_point_ts, last(number_value ORDER BY ts, reading_id) AS last_point_value,
       max(ts) >= TIMESTAMP '2025-06-30' AS active_24h
FROM points
GROUP BY device_id
