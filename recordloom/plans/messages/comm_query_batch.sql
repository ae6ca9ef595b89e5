WITH spring AS (
    SELECT * FROM comm_messages
    WHERE last_updated_at > TIMESTAMP '2025-03-06 05:00:00' AND last_updated_at < TIMESTAMP '2025-05-06 04:00:00'
)
SELECT 'identifier_prefix' AS query_name, 'all' AS group_value, count(*) AS total
FROM comm_messages WHERE cmnctn_identifier LIKE 'COMT1%' AND channel = 'Email'
UNION ALL
SELECT 'sms_period', 'all', count(*) FROM spring WHERE channel = 'SMS'
UNION ALL
SELECT 'vendor_prefix', 'all', count(*) FROM comm_messages WHERE vendor_name LIKE 'enable%'
UNION ALL
SELECT 'sms_opened_email', 'all', count(*) FROM comm_messages
WHERE channel = 'SMS' AND len(list_filter(distribution, lambda d: d.stype = 'email' AND d.opened = 'Y')) > 0
UNION ALL
SELECT 'vendor_distribution', coalesce(d.stype, 'unknown'), count(*)
FROM spring, unnest(distribution) AS deliveries(d)
WHERE vendor_name LIKE 'enable%'
GROUP BY 2
