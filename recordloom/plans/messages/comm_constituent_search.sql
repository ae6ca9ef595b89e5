WITH candidates AS (
    SELECT unnest(['', 'site', 'Screening reminder']) AS search_text,
           constituent_identifier, message_id, activity_at,
           list_transform([vendor_name, campaign_name, content_topic, activity, job_id],
                          lambda t: regexp_extract_all(lower(coalesce(t, '')), '[\pL\pN]+')) AS field_words
    FROM comm_messages
    WHERE constituent_identifier IS NOT NULL AND 'sms' IN regexp_extract_all(lower(channel), '[\pL\pN]+')
      AND activity_at BETWEEN TIMESTAMP '2024-07-01' AND TIMESTAMP '2025-07-01'
)
SELECT search_text, constituent_identifier,
       row_number() OVER (page ORDER BY activity_at DESC, message_id DESC)::INT AS hit_nbr,
       message_id, activity_at, count(*) OVER page AS total_hits
FROM candidates
WHERE list_bool_or(list_transform(
    field_words, lambda w: list_has_all(w, regexp_extract_all(lower(search_text), '[\pL\pN]+'))
))
WINDOW page AS (PARTITION BY search_text, constituent_identifier)
QUALIFY hit_nbr <= 50
