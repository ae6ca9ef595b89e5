SELECT ns, min(ts) AS prev_ts, first(total_size ORDER BY ts, sample_id) AS prev_size,
       max(ts) AS cur_ts, last(total_size ORDER BY ts, sample_id) AS cur_size,
       cur_size - prev_size AS size_change
FROM monitor_samples
WHERE sample_kind = 'collection' AND ns IS NOT NULL AND total_size IS NOT NULL
  AND (ts > TIMESTAMP '2025-06-21 12:00:00' AND ts < TIMESTAMP '2025-06-22 12:00:00'
       OR ts > TIMESTAMP '2025-06-30 12:00:00' AND ts < TIMESTAMP '2025-07-01 12:00:00')
GROUP BY ns
