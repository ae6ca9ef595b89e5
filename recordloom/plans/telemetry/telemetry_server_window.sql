WITH kept AS (
    SELECT * FROM telemetry
    WHERE device_id IN (SELECT device_id FROM assets)
      AND server_ts > TIMESTAMP '2025-06-18' AND server_ts <= TIMESTAMP '2025-06-30'
    QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY arrival_ts DESC, reading_id DESC) = 1
)
SELECT device_id, least(count(*), 100)::INT AS record_count,
       list({reading_id: reading_id, ts: ts, server_ts: server_ts} ORDER BY ts DESC)[1:100] AS records
FROM kept
GROUP BY device_id
