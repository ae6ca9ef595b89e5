WITH repaired AS (
    SELECT reading_id, device_id, ts,
           CASE WHEN server_ts < TIMESTAMP '2024-04-27 05:40:33' THEN ts ELSE server_ts END AS server_ts,
           coalesce(server_ts < TIMESTAMP '2024-04-27 05:40:33', false) AS est_timestamp
    FROM telemetry
    WHERE ts >= TIMESTAMP '2024-04-27 05:40:33'
)
SELECT *, date_diff('second', date_trunc('second', ts), date_trunc('second', server_ts)) AS time_diff
FROM repaired
WHERE time_diff IS NULL OR time_diff <= 10000
