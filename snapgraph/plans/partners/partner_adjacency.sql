SELECT node_type, name, list(neighbor ORDER BY neighbor) AS neighbors, count(*) AS n_neighbors
FROM pair_ends GROUP BY node_type, name
