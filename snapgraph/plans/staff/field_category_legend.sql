WITH used AS (
    SELECT DISTINCT field, coalesce(category, 'Uncategorized') AS category
    FROM staff_mentions LEFT JOIN lookup USING (field)
)
SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS category_rank,
    category_rank % 11 AS class_code, list(field ORDER BY field) AS science_fields,
    count(*) AS n_fields
FROM used GROUP BY category
