WITH
-- include: measure_fields
entries AS (
    SELECT asset_id, updated_at, e.field_name, e.field_value, e.ts, NULL AS new_ts, n AS tiebreak
    FROM assets, unnest(current_state) WITH ORDINALITY AS stored(e, n)
    WHERE e.field_name IS NOT NULL
    UNION ALL
    SELECT asset_id, updated_at, field_name, field_value, ts, ts, reading_id
    FROM assets JOIN measure_fields USING (device_id)
    WHERE field_value IS NOT NULL AND (updated_at IS NULL OR ts > updated_at)
)
SELECT asset_id, field_name, field_value, ts AS field_ts,
       coalesce(max(new_ts) OVER (PARTITION BY asset_id), updated_at) AS updated_at
FROM entries
QUALIFY row_number() OVER (PARTITION BY asset_id, field_name
                           ORDER BY new_ts DESC NULLS LAST, tiebreak DESC) = 1
