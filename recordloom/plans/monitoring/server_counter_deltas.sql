WITH paired AS (
    SELECT sample_id, host_name, ts,
           [counters.inserts, counters.updates, counters.deletes,
            try_cast(regexp_extract(replace(counters.queries, '*', ''), '^[+-]?[0-9]+$') AS BIGINT),
            counters.getmores, counters.commands,
            counters.tx_committed, counters.tx_started, counters.tx_aborted] AS totals,
           lag(totals) OVER (PARTITION BY host_name ORDER BY ts, sample_id) AS earlier
    FROM monitor_samples WHERE sample_kind = 'server'
),
changes AS (
    SELECT *, list_transform(totals, lambda v, i: CASE WHEN earlier IS NULL THEN 0 ELSE v - earlier[i] END) AS d
    FROM paired
)
SELECT sample_id, translate(host_name, ':.@,', '-_') AS host_key, ts,
       d[1] AS inserts_delta, d[2] AS updates_delta, d[3] AS deletes_delta, d[4] AS queries_delta,
       d[5] AS getmores_delta, d[6] AS commands_delta,
       d[7] AS tx_committed_delta, d[8] AS tx_started_delta, d[9] AS tx_aborted_delta
FROM changes
