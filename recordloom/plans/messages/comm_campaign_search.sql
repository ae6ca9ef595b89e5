WITH hits AS (
    SELECT *, row_number() OVER (ORDER BY activity_at DESC, message_id DESC) - 1 AS n
    FROM comm_messages
    WHERE activity_at BETWEEN TIMESTAMP '2024-09-26' AND TIMESTAMP '2025-05-30'
      AND 'email' IN regexp_extract_all(lower(channel), '[\pL\pN]+')
      AND list_has_any(regexp_extract_all(lower(vendor_name), '[\pL\pN]+'), ['quillora', 'dispatchery'])
      AND regexp_matches(
          lower(concat_ws(' ', campaign_name, content_topic, vendor_name, channel, job_id, campaign_id)),
          '(^|[^\pL\pN])p02')
)
SELECT message_id, n // 50 + 1 AS page_nbr, (n % 50 + 1)::INT AS hit_nbr, activity_at, campaign_id, job_id
FROM hits
