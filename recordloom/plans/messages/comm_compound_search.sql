WITH worded AS (
    SELECT message_id, cmnctn_identifier, activity_at,
           list_transform([cmnctn_identifier, channel, content_topic, campaign_name, vendor_name, activity],
                          lambda t: regexp_extract_all(lower(coalesce(t, '')), '[\pL\pN]+')) AS w
    FROM comm_messages
)
SELECT message_id, cmnctn_identifier,
       2 + list_has_any(w[3], ['refill', 'café'])::INT
         + (len(list_filter(w[4], lambda word, i: word = 'follow' AND w[4][i + 1] = 'up')) > 0)::INT
         + list_contains(flatten(w[3:6]), 'notice')::INT AS score
FROM worded
WHERE len(list_filter(w[1], lambda word: regexp_full_match(word, 'comt1.*'))) > 0
  AND activity_at >= TIMESTAMP '2024-11-25' AND activity_at < TIMESTAMP '2025-06-01'
  AND list_contains(w[2], 'email')
