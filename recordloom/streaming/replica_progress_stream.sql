WITH once AS (SELECT DISTINCT seq, ns, operation_type, cluster_time, received_at FROM change_events),
periods AS (
    SELECT time_bucket(INTERVAL 10 SECONDS, received_at) + INTERVAL 10 SECONDS AS check_time,
           count(*) FILTER (ns NOT IN ('test.mytest', 'test.mytest2')) AS change_count,
           max(cluster_time) AS newest
    FROM once
    WHERE received_at IS NOT NULL AND operation_type IN ('insert', 'update', 'replace', 'delete')
    GROUP BY 1
),
checks AS (
    SELECT check_time, change_count, max(newest) OVER (ORDER BY check_time) AS replica_time FROM periods
)
SELECT checks.*, cluster_time AS source_time, date_diff('second', replica_time, cluster_time) AS lag_seconds
FROM checks ASOF LEFT JOIN once ON check_time > cluster_time
