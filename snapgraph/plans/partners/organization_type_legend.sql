WITH counts AS (
    SELECT organization_type, count(*) AS n_links,
        list_position(['University', 'Federal agency or department', 'State agency or department',
            'Public/Private', 'Public Research Lab', 'NGO', 'Network/ Collaborative',
            'Local or Regional agency', 'Non-profit', 'Tribe', 'Other'], organization_type) AS place
    FROM (SELECT unnest(types) AS organization_type FROM links) GROUP BY organization_type
)
SELECT organization_type, n_links, place IS NOT NULL AS known,
    coalesce(place - 1,
        11 + (row_number() OVER (PARTITION BY place ORDER BY organization_type) - 1) % 5)::INT
        AS class_code
FROM counts
