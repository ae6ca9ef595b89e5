SELECT device_id, ts, count(*) AS copies, list(reading_id ORDER BY reading_id) AS reading_ids
FROM telemetry
WHERE device_id IS NOT NULL
GROUP BY device_id, ts
HAVING count(*) > 1
