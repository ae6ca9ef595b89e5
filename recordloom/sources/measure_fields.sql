-- The readings that have a device and well-formed measures, and each field of those.
measured AS (
    SELECT * EXCLUDE (measures), try_cast(measures AS JSON) AS j
    FROM telemetry
    WHERE device_id IS NOT NULL AND json_type(try_cast(measures AS JSON)) = 'OBJECT'
),
measure_fields AS (
    SELECT reading_id, device_id, ts, e.key AS field_name, e.value ->> '$' AS field_value,
           CASE WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN e.type = 'VARCHAR' THEN 'string'
                ELSE lower(e.type) END AS field_type,
           CASE WHEN field_type = 'number' THEN field_value::DOUBLE END AS number_value
    FROM measured, json_each(j) e
    QUALIFY row_number() OVER (PARTITION BY reading_id, e.key ORDER BY e.id DESC) = 1
),
