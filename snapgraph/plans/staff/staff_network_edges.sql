WITH edges AS (
    SELECT 'field_staff' AS edge_type, field AS source, contact AS target,
        min([row_no, place]) AS first_seen
    FROM staff_mentions GROUP BY field, contact
    UNION ALL SELECT 'staff_division', contact, division, [min(row_no)]
    FROM staff_mentions GROUP BY contact, division
)
SELECT edge_type, source, target, row_number() OVER (ORDER BY edge_type, first_seen) - 1 AS edge_no
FROM edges
