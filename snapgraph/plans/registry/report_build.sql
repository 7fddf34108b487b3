SELECT 'coverage' AS result, count(*) AS n_rows, coalesce(sum(n_mentions), 0)::BIGINT AS total
FROM entry_counts
UNION ALL SELECT 'partner_edges', count(*), coalesce(sum(weight), 0)::BIGINT FROM pairs
UNION ALL
SELECT 'partner_nodes', count(DISTINCT (node_type, name)), coalesce(sum(weight), 0)::BIGINT
FROM pair_ends
UNION ALL
SELECT 'staff_edges', count(DISTINCT (field, contact)) + count(DISTINCT (contact, division)), NULL
FROM staff_mentions
UNION ALL
SELECT 'staff_nodes',
    count(DISTINCT field) + count(DISTINCT contact) + count(DISTINCT division), NULL
FROM staff_mentions
UNION ALL SELECT 'changes', count(change), count(*) FILTER (collision) FROM comparison
