WITH flagged AS (
    SELECT ts, server_ts,
           ts < TIMESTAMP '2024-04-27 05:40:33' AS early,
           server_ts < TIMESTAMP '2024-04-27 05:40:33' AS early_server,
           ts > max(ts) OVER () - INTERVAL 48 HOURS AS recent
    FROM telemetry
)
SELECT count(*) AS readings,
       count(*) FILTER (early) AS early_ts,
       count(*) FILTER (early_server) AS early_server_ts,
       count(*) FILTER (early AND early_server) AS early_both,
       count(*) FILTER (server_ts IS NULL) AS missing_server_ts,
       max(ts) AS max_ts,
       count(*) FILTER (recent) AS last_two_days,
       coalesce(list(ts ORDER BY ts DESC)[1:20], []) AS newest_ts
FROM flagged
