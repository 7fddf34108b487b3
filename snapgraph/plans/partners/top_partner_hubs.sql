SELECT node_type,
    (row_number() OVER (PARTITION BY node_type ORDER BY sum(weight) DESC, name))::INT AS rank,
    name, sum(weight)::BIGINT AS connections
FROM pair_ends GROUP BY node_type, name QUALIFY rank <= 5
