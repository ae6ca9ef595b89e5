SELECT coalesce(metadata.tenant_id, 'unknown') AS tenant_id, date_trunc('hour', arrival_ts) AS window_start,
       count(*) AS readings,
       max(date_diff('second', date_trunc('second', ts), date_trunc('second', arrival_ts))) AS worst_delay_s
FROM telemetry
GROUP BY 1, 2
