WITH
-- include: measure_fields
totals AS (SELECT device_id, count(*) AS readings FROM measured GROUP BY device_id),
fields AS (
    SELECT device_id, field_name, count(*) AS occurrences,
           list_sort(list(DISTINCT field_type)) AS data_types,
           first(field_value ORDER BY ts DESC, reading_id DESC)
               FILTER (field_value IS NOT NULL) AS current_value,
           list_sort(list_distinct(list(field_value)))[1:10] AS sample_values
    FROM measure_fields
    GROUP BY device_id, field_name
)
SELECT device_id, field_name, occurrences,
       round_even((10000 * occurrences)::DOUBLE / readings, 0) / 100 AS occurrence_pct,
       data_types, current_value, sample_values
FROM fields JOIN totals USING (device_id)
