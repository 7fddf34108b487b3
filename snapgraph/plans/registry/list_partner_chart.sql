WITH live_links AS (
    FROM all_links JOIN live_files ON file_id = upload_id WHERE source = 'file'
), known AS (
    SELECT unnest(names) AS organization_type, generate_subscripts(names, 1) - 1 AS code
    FROM (SELECT ['University', 'Federal agency or department', 'State agency or department',
        'Public/Private', 'Public Research Lab', 'NGO', 'Network/ Collaborative',
        'Local or Regional agency', 'Non-profit', 'Tribe', 'Other'] AS names)
), unlisted AS (
    SELECT *, 11 + (rank() OVER (PARTITION BY list_name ORDER BY organization_type) - 1) % 5 AS code
    FROM (SELECT DISTINCT list_name, unnest(types) AS organization_type FROM live_links)
    ANTI JOIN known USING (organization_type)
), nodes AS (
    SELECT list_name, file_id, 'division' AS node_type, division AS name,
        sum(weight)::BIGINT AS degree, NULL AS organization_type
    FROM live_links GROUP BY list_name, file_id, division
    UNION ALL SELECT list_name, file_id, 'org', organization, sum(weight)::BIGINT,
        coalesce(arg_min(types[1], row_no) FILTER (len(types) > 0), 'Other')
    FROM live_links GROUP BY list_name, file_id, organization
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY list_name, node_type ORDER BY name) - 1 AS name_rank,
        greatest(max(degree) OVER (PARTITION BY list_name) - 1, 1) AS span
    FROM nodes
)
SELECT list_name, node_type, name, file_id, degree, (8 + 20 * (degree - 1) // span)::INT AS size,
    organization_type, coalesce(known.code, unlisted.code, name_rank % 14)::INT AS class_code
FROM ranked
LEFT JOIN known USING (organization_type)
LEFT JOIN unlisted USING (list_name, organization_type)
