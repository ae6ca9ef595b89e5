WITH
-- include: changed_documents
stored AS (SELECT * FROM activities)
SELECT activity_id, seq, user_id, category, created_at, metrics FROM stored
