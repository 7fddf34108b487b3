WITH nodes AS (
    SELECT node_type, name, sum(weight)::BIGINT AS degree FROM pair_ends GROUP BY ALL
), first_types AS (
    SELECT organization AS name, arg_min(types[1], row_no) AS first_type
    FROM links WHERE len(types) > 0 GROUP BY organization
)
SELECT node_type, name, degree,
    floor(8 + 20 * (degree - 1) / greatest(max(degree) OVER () - 1, 1))::INT AS size,
    if(node_type = 'org', coalesce(first_type, 'Other'), NULL) AS organization_type,
    if(node_type = 'division', (row_number() OVER (PARTITION BY node_type ORDER BY name) - 1) % 14,
        NULL)::INT AS class_code
FROM nodes LEFT JOIN first_types USING (name)
