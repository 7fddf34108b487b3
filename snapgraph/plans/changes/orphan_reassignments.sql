WITH candidates AS (
    SELECT a.id AS removed_id, b.id AS new_id,
        len([i FOR i IN range(1, 10) IF a.old_cells[i].key = b.new_cells[i].key])::INT AS n_equal
    FROM (FROM comparison WHERE change = 'removed') a
    LEFT JOIN (FROM comparison WHERE change = 'new' AND len(new_cells[1].items) > 0) b
        ON a.old_cells[1].key = b.new_cells[1].key AND a.old_cells[8].key = b.new_cells[8].key
        AND a.old_cells[9].key = b.new_cells[9].key
)
SELECT removed_id, count(new_id) AS n_candidates,
    first(new_id ORDER BY n_equal DESC, new_id) AS new_id,
    nullif(max(n_equal), 0) AS n_equal_columns
FROM candidates GROUP BY removed_id
