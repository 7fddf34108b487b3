WITH nodes AS (
    SELECT 'field' AS node_type, field AS name, count(DISTINCT contact) AS degree
    FROM staff_mentions GROUP BY field
    UNION ALL SELECT 'staff', contact, count(DISTINCT field) + count(DISTINCT division)
    FROM staff_mentions GROUP BY contact
)
SELECT node_type,
    (row_number() OVER (PARTITION BY node_type ORDER BY degree DESC, name))::INT AS rank,
    name, degree
FROM nodes QUALIFY rank <= 5
