SELECT 'staff' AS node_type, contact AS name, list_sort(list(DISTINCT field)) AS science_fields,
    []::VARCHAR[] AS staff, list_sort(list(DISTINCT division)) AS divisions
FROM staff_mentions GROUP BY contact
UNION ALL SELECT 'field', field, [], list_sort(list(DISTINCT contact)), []
FROM staff_mentions GROUP BY field
UNION ALL SELECT 'division', division, [], list_sort(list(DISTINCT contact)), []
FROM staff_mentions GROUP BY division
