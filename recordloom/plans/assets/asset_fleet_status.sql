WITH prepared AS (
    SELECT *, coalesce(list_filter(alarms, lambda a: a.is_active), []) AS ringing,
           list_transform(current_state, lambda e: try_cast(e.field_value AS DOUBLE)) AS numbers
    FROM assets
)
SELECT coalesce(tenant_id, 'unknown') AS tenant_id, coalesce(vendor, 'unknown') AS vendor,
       count(*) AS asset_count,
       count(*) FILTER (is_active) AS active_count,
       count(*) FILTER (NOT is_active) AS inactive_count,
       count(*) FILTER (location_id IS NULL) AS unassigned,
       count(*) FILTER (in_service_at > TIMESTAMP '2025-06-30') AS new_24h,
       count(*) FILTER (in_service_at > TIMESTAMP '2025-06-01') AS new_30d,
       count(*) FILTER (updated_at >= TIMESTAMP '2025-06-30') AS heard_24h,
       count(*) FILTER (len(list_filter(numbers, lambda n: isfinite(n) AND n > 100)) > 0) AS out_of_tolerance,
       count(*) FILTER (len(ringing) > 0) AS alarmed,
       count(*) FILTER (
           len(list_filter(ringing, lambda a: a.last_active_at >= TIMESTAMP '2025-06-30')) > 0
       ) AS alarmed_24h,
       sum(len(ringing))::BIGINT AS open_alarms
FROM prepared
GROUP BY 1, 2
