SELECT device_id, metadata.asset_id AS asset_id, metadata.tenant_id AS tenant_id, device_type,
       count(*) OVER device AS readings, ts AS first_ts, max(ts) OVER device AS last_ts
FROM telemetry
WHERE device_id IS NOT NULL AND ts > TIMESTAMP '2025-06-18' AND ts <= TIMESTAMP '2025-06-30'
WINDOW device AS (PARTITION BY device_id)
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts, reading_id) = 1
