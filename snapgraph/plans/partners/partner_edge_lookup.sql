SELECT *,
    row_number() OVER (PARTITION BY node_type, name ORDER BY weight DESC, neighbor)
        AS neighbor_rank,
    weight / sum(weight) OVER (PARTITION BY node_type, name) AS share
FROM pair_ends
