WITH nodes AS (
    SELECT node_type, name, sum(weight) AS degree, count(*) AS n_neighbors
    FROM pair_ends GROUP BY ALL
), hubs AS (
    SELECT * FROM nodes QUALIFY row_number() OVER (PARTITION BY node_type ORDER BY degree DESC) <= 5
)
SELECT 'coverage_document' AS data_set, count(DISTINCT category) AS n_rows,
    coalesce(sum(n_mentions), 0)::BIGINT AS total
FROM entry_counts
UNION ALL SELECT 'node_label_table', count(*), coalesce(sum(degree), 0)::BIGINT FROM nodes
UNION ALL SELECT 'partner_adjacency', count(*), coalesce(sum(n_neighbors), 0)::BIGINT FROM nodes
UNION ALL
SELECT 'partner_pair_details', count(DISTINCT (row_no, organization)),
    coalesce(sum(weight), 0)::BIGINT
FROM links WHERE division <> ''
UNION ALL SELECT 'top_partner_hubs', count(*), coalesce(sum(degree), 0)::BIGINT FROM hubs
UNION ALL
SELECT 'organization_type_legend', count(DISTINCT item), count(*)
FROM links, unnest(types) each_type(item)
