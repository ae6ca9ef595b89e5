WITH
-- include: current_entities
chosen AS (
    SELECT * FROM current_members
    WHERE last_name[:2] IN ('Ho', 'Ma', 'Dr', 'Fl', 'Br', 'La', 'Bl', 'Jo')
)
SELECT last_name, last_name[:2] AS name_prefix, count(*) AS member_count,
       avg(2025 - year(birth_date)) AS avg_age
FROM chosen
GROUP BY last_name
