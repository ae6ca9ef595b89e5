SELECT doc_type, taxonomy_identifier, message_id, constituent_identifier, activity, last_updated_at
FROM comm_messages
WHERE is_medicaid = 'N'
QUALIFY row_number() OVER (PARTITION BY doc_type, taxonomy_identifier ORDER BY message_id DESC) = 1
