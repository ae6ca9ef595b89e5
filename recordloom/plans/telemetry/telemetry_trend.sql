WITH
-- include: measure_fields
kept AS (
    SELECT reading_id FROM telemetry
    QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY arrival_ts DESC, reading_id DESC) = 1
),
owners AS (
    SELECT * FROM assets QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY asset_id) = 1
),
device_groups AS (
    SELECT device_id, 'geography' AS group_kind, coalesce(state_code, 'unknown') AS group_value FROM owners
    UNION ALL
    SELECT device_id, 'asset_type', coalesce(category, 'unknown') FROM owners
)
SELECT group_kind, group_value, field_name, ts::DATE AS trend_date, count(*) AS points,
       avg(number_value) AS avg_value, min(number_value) AS min_value, max(number_value) AS max_value
FROM measure_fields JOIN kept USING (reading_id) JOIN device_groups USING (device_id)
WHERE field_type = 'number'
GROUP BY group_kind, group_value, field_name, trend_date
