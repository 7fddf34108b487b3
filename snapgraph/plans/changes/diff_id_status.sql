SELECT id, if(change IN ('new', 'removed'), change, 'shared') AS id_status,
    row_number() OVER (PARTITION BY id_status ORDER BY id) AS position, n_old_rows, n_new_rows
FROM comparison
