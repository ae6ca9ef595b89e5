WITH matches AS (
    SELECT reading_id, device_id, ts, measures, row_number() OVER (ORDER BY device_id, ts, reading_id) AS n
    FROM telemetry
    WHERE device_id IN (SELECT device_id FROM assets, unnest(alarms) AS raised(alarm) WHERE alarm.is_active)
)
SELECT hit.* EXCLUDE (n), (hit.n - 1) // 100 + 1 AS page_nbr, ((hit.n - 1) % 100 + 1)::INT AS hit_nbr,
       before.device_id AS after_device_id, before.ts AS after_ts, before.reading_id AS after_reading_id
FROM matches hit LEFT JOIN matches before ON before.n = (hit.n - 1) // 100 * 100
