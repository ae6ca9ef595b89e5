WITH heard AS (
    SELECT DISTINCT device_id, ts FROM telemetry WHERE device_id IS NOT NULL AND ts <= TIMESTAMP '2025-07-01'
)
SELECT device_id, ts AS last_heard_ts, ts + INTERVAL 24 HOURS AS silent_at,
       lead(ts) OVER (PARTITION BY device_id ORDER BY ts) AS resumed_ts
FROM heard
QUALIFY coalesce(resumed_ts, TIMESTAMP '2025-07-01') > silent_at
