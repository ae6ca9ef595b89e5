WITH
-- include: landed_lines
wanted AS (
    SELECT j ->> 'constituent_identifier' FROM json_records
    WHERE file_kind = 'comm_topic' AND json_type(j, 'constituent_identifier') = 'VARCHAR'
)
SELECT activity_at, message_id, taxonomy_identifier, constituent_identifier, channel, campaign_name, activity
FROM comm_messages WHERE constituent_identifier IN (FROM wanted)
