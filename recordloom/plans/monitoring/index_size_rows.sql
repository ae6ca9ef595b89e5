WITH objects AS (
    SELECT sample_id, ns, ts, try_cast(index_sizes AS JSON) AS j FROM monitor_samples
    WHERE sample_kind = 'collection' AND json_type(j) = 'OBJECT'
)
SELECT sample_id, e.key AS index_name, ns, ts,
       CASE WHEN e.type IN ('BIGINT', 'UBIGINT') THEN try_cast(e.value::VARCHAR AS BIGINT) END AS index_size
FROM objects, json_each(j) e
QUALIFY row_number() OVER (PARTITION BY sample_id, e.key ORDER BY e.id DESC) = 1
