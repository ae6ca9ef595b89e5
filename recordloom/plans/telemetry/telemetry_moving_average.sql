WITH
-- include: measure_fields
temperatures AS (
    SELECT reading_id, number_value AS air_temp FROM measure_fields WHERE field_name = 'air_temp'
)
SELECT reading_id, device_id, ts, air_temp,
       avg(air_temp) OVER (PARTITION BY device_id ORDER BY ts
                           RANGE BETWEEN INTERVAL 99 MINUTES PRECEDING AND CURRENT ROW) AS avg_temp
FROM telemetry LEFT JOIN temperatures USING (reading_id)
WHERE device_id IS NOT NULL
