WITH
-- include: changed_documents
used AS (
    SELECT seq,
           CASE WHEN json_type(j, 'counter') LIKE '%BIGINT' THEN try_cast(j ->> 'counter' AS BIGINT) END AS counter,
           CASE WHEN json_type(j, 'tally') LIKE '%BIGINT' THEN try_cast(j ->> 'tally' AS BIGINT) END AS tally
    FROM changed_documents
    WHERE ns = 'ops.counters' AND operation_type IN ('insert', 'update', 'replace') AND (j ->> 'updated') IS NULL
)
SELECT counter, counter + 100000 AS updated_counter, last(tally ORDER BY seq) + 100000 AS updated_tally,
       max(seq) AS seq, count(*) AS stamp_count
FROM used
WHERE counter IS NOT NULL
GROUP BY counter
