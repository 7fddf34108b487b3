WITH live_mentions AS (
    SELECT *, arg_min(field, place) OVER (PARTITION BY file_id, row_no) AS leader
    FROM field_mentions JOIN live_files ON file_id = upload_id
    WHERE source = 'file' AND NOT plain AND contact IS NOT NULL AND division IS NOT NULL
), nodes AS (
    SELECT list_name, file_id, 'field' AS node_type, live_mentions.field AS name,
        arg_min(coalesce(category, 'Uncategorized'), row_no) AS category
    FROM live_mentions LEFT JOIN lookup ON lookup.field = leader
    GROUP BY list_name, file_id, live_mentions.field
    UNION SELECT list_name, file_id, 'staff', contact, NULL FROM live_mentions
    UNION SELECT list_name, file_id, 'division', division, NULL FROM live_mentions
), ranked AS (
    SELECT *, rank() OVER (tier ORDER BY category, name) - 1 AS r, count(*) OVER tier AS n,
        if(node_type = 'field', dense_rank() OVER (tier ORDER BY category) - 1, NULL) AS c,
        count(DISTINCT category) OVER tier AS k
    FROM nodes WINDOW tier AS (PARTITION BY list_name, node_type)
)
SELECT list_name, node_type, name, file_id, category, (c % 11)::INT AS class_code,
    if(node_type = 'division', 18, 14) AS size,
    CASE node_type WHEN 'field' THEN -900 WHEN 'staff' THEN 0 ELSE 900 END AS x,
    CASE WHEN node_type = 'field' THEN 60 + 80 * c + r * (3960 - 80 * k) / greatest(n - 1, 1)
         WHEN n = 1 THEN 2000 ELSE 60 + 3880 * r / (n - 1) END AS y
FROM ranked
