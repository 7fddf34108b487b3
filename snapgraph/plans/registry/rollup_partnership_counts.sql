WITH leaves AS (
    SELECT a.item AS organization_type, b.item AS partnership_type, c.item AS field
    FROM incoming, unnest(organization_types.items) a(item),
        unnest(partnership_types.items) b(item), unnest(science_fields.items) c(item)
)
SELECT list_count([organization_type, partnership_type, field])::INT AS depth,
    organization_type, partnership_type, field, count(*) AS value,
    count(*) / (SELECT count(*) FROM leaves) AS share
FROM leaves GROUP BY ROLLUP (organization_type, partnership_type, field) HAVING count(*) > 0
