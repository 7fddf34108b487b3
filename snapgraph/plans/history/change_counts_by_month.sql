SELECT date_trunc('month', uploaded_at)::DATE AS month, count(DISTINCT upload_id) AS n_uploads,
    count(*) FILTER (change = 'new') AS n_new, count(*) FILTER (change = 'removed') AS n_removed,
    count(*) FILTER (change = 'changed') AS n_changed, count(*) FILTER (collision) AS n_collisions,
    count(DISTINCT id) FILTER (change IS NOT NULL) AS n_ids
FROM uploads LEFT JOIN steps USING (upload_id) GROUP BY month
