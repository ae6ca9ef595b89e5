WITH requests(request_nbr, constituent_identifier, wanted_channel, wanted_words) AS (
    VALUES (1, '17~5000000', ['sms'], []), (2, '17~5000000', [], ['site']), (3, '17~5000101', [], [])
),
matches AS (
    SELECT *, row_number() OVER (request ORDER BY activity_at DESC, message_id DESC) - 1 AS n,
           count(*) OVER request AS total_hits
    FROM requests JOIN comm_messages USING (constituent_identifier)
    WHERE activity_at BETWEEN TIMESTAMP '2024-07-01' AND TIMESTAMP '2025-07-01'
      AND list_has_all(regexp_extract_all(lower(coalesce(channel, '')), '[\pL\pN]+'), wanted_channel)
      AND list_bool_or(list_transform(
          [vendor_name, campaign_name, content_topic, activity, job_id],
          lambda t: list_has_all(regexp_extract_all(lower(coalesce(t, '')), '[\pL\pN]+'), wanted_words)
      ))
    WINDOW request AS (PARTITION BY request_nbr)
)
SELECT request_nbr, message_id, (n // 50 + 1)::INT AS page_nbr, (n % 50 + 1)::INT AS hit_nbr, total_hits,
       activity_at, channel, campaign_name, activity
FROM matches
