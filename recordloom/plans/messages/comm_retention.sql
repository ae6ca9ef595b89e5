SELECT doc_type, coalesce(strftime(archive_date, '%Y-%m'), 'none') AS archive_month,
       count(*) FILTER (archive_date < TIMESTAMP '2025-01-02') AS expired_rows,
       count(*) - expired_rows AS kept_rows,
       min(archive_date) FILTER (archive_date >= TIMESTAMP '2025-01-02') AS oldest_kept
FROM comm_messages
GROUP BY doc_type, archive_month
