WITH fields AS (
    SELECT message_id,
           ['taxonomy_identifier', 'cmnctn_identifier', 'constituent_identifier', 'doc_type', 'channel',
            'vendor_name', 'campaign_id', 'campaign_name', 'job_id', 'content_topic', 'activity',
            'is_medicaid'] AS names,
           to_json(m) AS j
    FROM comm_messages m
),
matched AS (
    SELECT message_id, list_filter(names, lambda name: list_has_any(
        regexp_extract_all(lower(j ->> name), '[\pL\pN]+'), ['refill', 'notice']
    )) AS matched_fields
    FROM fields
)
SELECT message_id, len(matched_fields)::INT AS score, matched_fields FROM matched WHERE score > 0
