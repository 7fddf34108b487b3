WITH hubs AS (
    SELECT node_type, name FROM pair_ends GROUP BY node_type, name
    QUALIFY row_number() OVER (PARTITION BY node_type ORDER BY sum(weight) DESC, name) <= 5
)
SELECT *,
    row_number() OVER (PARTITION BY node_type, name ORDER BY weight DESC, neighbor)
        AS neighbor_rank,
    weight / sum(weight) OVER (PARTITION BY node_type, name) AS share
FROM pair_ends SEMI JOIN hubs USING (node_type, name)
