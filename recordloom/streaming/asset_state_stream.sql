WITH
-- include: measure_fields
offered AS (
    SELECT asset_id, reading_id, ts,
           coalesce(ts > greatest(updated_at, max(ts) OVER (
               PARTITION BY asset_id ORDER BY arrival_ts, reading_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), true) AS taken
    FROM assets JOIN measured USING (device_id)
),
tallies AS (
    SELECT asset_id, max(ts) FILTER (taken) AS newest,
           count(*) FILTER (taken) AS applied, count(*) FILTER (NOT taken) AS ignored
    FROM offered GROUP BY asset_id
),
entries AS (
    SELECT asset_id, e.field_name, e.field_value, NULL AS ts, n
    FROM assets, unnest(current_state) WITH ORDINALITY AS stored(e, n)
    UNION ALL
    SELECT asset_id, field_name, field_value, offered.ts, 0
    FROM offered JOIN measure_fields USING (reading_id) WHERE taken AND field_value IS NOT NULL
),
states AS (
    SELECT asset_id,
           last(field_value ORDER BY ts NULLS FIRST, n) FILTER (field_name = 'air_temp') AS air_temp,
           last(field_value ORDER BY ts NULLS FIRST, n) FILTER (field_name = 'power') AS power,
           last(field_value ORDER BY ts NULLS FIRST, n) FILTER (field_name = 'mode') AS run_mode
    FROM entries GROUP BY asset_id
)
SELECT asset_id, coalesce(newest, updated_at) AS updated_at, coalesce(applied, 0) AS applied,
       coalesce(ignored, 0) AS ignored, air_temp, power, run_mode
FROM assets LEFT JOIN tallies USING (asset_id) LEFT JOIN states USING (asset_id)
