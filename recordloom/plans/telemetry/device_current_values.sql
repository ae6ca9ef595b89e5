WITH
-- include: measure_fields
reported AS (SELECT * FROM measure_fields WHERE field_value IS NOT NULL)
SELECT device_id, field_name, field_value, ts
FROM reported
QUALIFY row_number() OVER (PARTITION BY device_id, field_name ORDER BY ts DESC, reading_id DESC) = 1
