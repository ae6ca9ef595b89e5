WITH
-- include: changed_documents
per_metric AS (
    SELECT user_id, m.type AS metric_type, count(*) AS readings,
           last(m.value ORDER BY created_at NULLS FIRST, activity_id, n)
               FILTER (m.value IS NOT NULL) AS latest_value
    FROM activities, unnest(metrics) WITH ORDINALITY AS elements(m, n)
    WHERE m.type IS NOT NULL
    GROUP BY 1, 2
),
lists AS (
    SELECT user_id, list(struct_pack(metric_type, readings, latest_value) ORDER BY metric_type) AS listed
    FROM per_metric GROUP BY user_id
)
SELECT user_id, activity_count, coalesce(listed, []) AS metrics
FROM (SELECT user_id, count(*) AS activity_count FROM activities WHERE user_id IS NOT NULL GROUP BY user_id)
LEFT JOIN lists USING (user_id)
