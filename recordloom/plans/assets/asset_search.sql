WITH prepared AS (
    SELECT *, coalesce(list_filter(alarms, lambda a: a.is_active), []) AS ringing,
           list_transform(current_state, lambda e: try_cast(e.field_value AS DOUBLE)) AS numbers
    FROM assets
),
answered AS (
    SELECT *,
           unnest(['active', 'inactive', 'unassigned', 'new_24h', 'new_30d', 'heard_24h',
                   'out_of_tolerance', 'alarmed', 'alarmed_24h']) AS question,
           unnest([is_active, NOT is_active, location_id IS NULL, in_service_at > TIMESTAMP '2025-06-30',
                   in_service_at > TIMESTAMP '2025-06-01', updated_at >= TIMESTAMP '2025-06-30',
                   len(list_filter(numbers, lambda n: isfinite(n) AND n > 100)) > 0, len(ringing) > 0,
                   len(list_filter(ringing, lambda a: a.last_active_at >= TIMESTAMP '2025-06-30')) > 0]) AS answer
    FROM prepared
)
SELECT question, asset_id, asset_name, tenant_id, location_id,
       list_transform(ringing, lambda a: a.alarm_code) AS open_alarm_codes
FROM answered
WHERE answer
