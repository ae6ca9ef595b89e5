WITH kept AS (
    SELECT * FROM telemetry
    WHERE device_id IS NOT NULL AND ts > TIMESTAMP '2025-06-18' AND ts <= TIMESTAMP '2025-06-30'
    QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY arrival_ts DESC, reading_id DESC) = 1
)
SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY ts DESC)::INT AS recency,
       reading_id, ts, server_ts, arrival_ts, measures
FROM kept
QUALIFY recency <= 100
