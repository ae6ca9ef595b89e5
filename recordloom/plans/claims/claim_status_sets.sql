SELECT claim_id, count(DISTINCT update_id) AS update_count,
       list_sort(list_distinct(list(claim_status))) AS statuses,
       list_sort(list_distinct(list(claim_status_text))) AS status_texts,
       list_sort(list_distinct(list(claim_type))) AS claim_types,
       list_sort(list_distinct(list(sequence_id))) AS sequence_ids,
       max(updated_at) AS last_updated_at
FROM claim_updates
GROUP BY claim_id
