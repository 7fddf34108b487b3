WITH counts AS (
    SELECT upload_id, count(new_cells) AS n_records, count(*) FILTER (change = 'new') AS n_new,
        count(*) FILTER (change = 'removed') AS n_removed,
        count(*) FILTER (change = 'changed') AS n_changed,
        count(*) FILTER (collision) AS n_collisions
    FROM uploads LEFT JOIN steps USING (upload_id) GROUP BY upload_id
)
SELECT *, if(n_collisions > 0, 'blocked', 'published') AS outcome,
    n_collisions = 0 AND n_new + n_removed + n_changed > 0 AS has_issue,
    max(if(n_collisions = 0, upload_id, NULL)) OVER (ORDER BY upload_id) AS live_upload_id
FROM counts
