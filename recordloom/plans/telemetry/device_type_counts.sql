SELECT coalesce(device_type, 'unknown') AS device_type, count(*) AS readings, count(DISTINCT device_id) AS devices
FROM telemetry
GROUP BY 1
