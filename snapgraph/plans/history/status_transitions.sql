WITH moves AS (
    SELECT id, array_to_string(list_sort(old_cells[5].items), ', ') AS from_status,
        array_to_string(list_sort(new_cells[5].items), ', ') AS to_status
    FROM steps WHERE old_cells IS NOT NULL
)
SELECT from_status, to_status, count(*) AS n_moves, count(DISTINCT id) AS n_ids,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM moves GROUP BY from_status, to_status
