SELECT row_number() OVER (ORDER BY node_type, name) AS node_id, node_type, name AS node_name,
    sum(weight)::BIGINT AS degree,
    if(node_type = 'org', first(neighbor ORDER BY weight DESC, neighbor), NULL) AS dominant_division
FROM pair_ends GROUP BY node_type, name
