WITH edges AS (
    SELECT source AS side, 'field' AS from_type, field AS from_name, 'staff' AS to_type,
        contact AS to_name
    FROM all_staff_mentions
    UNION SELECT source, 'staff', contact, 'division', division FROM all_staff_mentions
), nodes AS (
    SELECT from_type AS node_type, from_name AS name,
        CASE WHEN min(side) <> max(side) THEN 'kept' WHEN min(side) = 'new' THEN 'new'
             ELSE 'removed' END AS state
    FROM (SELECT side, from_type, from_name FROM edges
          UNION SELECT side, to_type, to_name FROM edges)
    GROUP BY from_type, from_name
)
SELECT from_type || '_' || to_type AS edge_type, from_name AS source, to_name AS target,
    if(min(side) = 'new', 'new', 'removed') AS edge_state, min(a.state) AS source_state,
    min(b.state) AS target_state
FROM edges
JOIN nodes a ON a.node_type = from_type AND a.name = from_name
JOIN nodes b ON b.node_type = to_type AND b.name = to_name
GROUP BY from_type, to_type, from_name, to_name HAVING count(*) = 1
