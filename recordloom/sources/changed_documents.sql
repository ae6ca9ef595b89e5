-- Each change event once if it carries a well-formed document, and the newest wellness activities.
changed_documents AS (
    SELECT *, try_cast(full_document AS JSON) AS j FROM (SELECT DISTINCT * FROM change_events)
    WHERE json_type(j) = 'OBJECT'
),
activities AS (
    SELECT a ->> 'id' AS activity_id, seq, a ->> '$.user.user_id' AS user_id, a ->> 'category' AS category,
           try_cast(a ->> 'created_at' AS TIMESTAMP) AS created_at,
           coalesce(from_json(a -> 'metrics', '[{"type": "VARCHAR", "unit": "VARCHAR", "value": "DOUBLE"}]'),
                    []) AS metrics
    FROM changed_documents, unnest(json_extract(j, '$.data[*]')) WITH ORDINALITY AS elements(a, n)
    WHERE ns = 'wellness.batches' AND operation_type IN ('insert', 'update') AND json_type(a, 'id') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY seq DESC, n DESC) = 1
),
