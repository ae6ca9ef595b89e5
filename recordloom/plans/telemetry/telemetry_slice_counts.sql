SELECT time_bucket(INTERVAL 6 HOURS, ts - INTERVAL 1 MICROSECOND) AS slice_start,
       ['unknown', 'chiller', 'air_handler', 'boiler', 'vav', 'air_handler', 'fan', 'room_temp',
        'set_point', 'power'][right(device_id, 4)::INT // 1000 + 1] AS device_class,
       count(*) AS readings, count(DISTINCT device_id) AS devices
FROM telemetry
WHERE regexp_full_match(device_id, '[0-9]+')
GROUP BY slice_start, device_class
