WITH sizes AS (
    SELECT ns, substr(ns, strpos(ns, '.') + 1) AS collection,
           min(ts) AS prev_ts, first(total_size ORDER BY ts, sample_id) AS prev_size,
           max(ts) AS cur_ts, last(total_size ORDER BY ts, sample_id) AS cur_size
    FROM monitor_samples
    WHERE sample_kind = 'collection' AND total_size IS NOT NULL
      AND NOT regexp_matches(collection, 'system|vw_|_vw')
      AND (ts > TIMESTAMP '2025-06-23 23:50:00' AND ts < TIMESTAMP '2025-06-24'
           OR ts > TIMESTAMP '2025-06-30 23:50:00' AND ts < TIMESTAMP '2025-07-01')
    GROUP BY ns
)
SELECT ns, prev_ts, prev_size, cur_ts, cur_size, (cur_size - prev_size) / nullif(prev_size, 0) AS growth,
       CASE collection WHEN 'comm_summary' THEN 9 WHEN 'comm_detail' THEN 7 WHEN 'messages' THEN 4 END AS criticality,
       CASE collection WHEN 'comm_summary' THEN 88 WHEN 'comm_detail' THEN 52 WHEN 'messages' THEN 22 END AS busyness
FROM sizes
WHERE cur_size > 1000000000 AND growth > 0.1
