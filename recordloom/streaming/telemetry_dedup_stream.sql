SELECT device_id, ts, reading_id, arrival_ts, measures, count(*) OVER reading AS copies
FROM telemetry
WHERE device_id IS NOT NULL
WINDOW reading AS (PARTITION BY device_id, ts)
QUALIFY row_number() OVER (reading ORDER BY arrival_ts DESC, reading_id DESC) = 1
