WITH first_places AS (
    SELECT row_no, coalesce(category, 'Uncategorized') AS name, min(place) AS place
    FROM field_mentions LEFT JOIN lookup USING (field)
    WHERE source = 'new' AND NOT plain GROUP BY ALL
), per_row AS (
    SELECT row_no, list(name ORDER BY place) AS categories FROM first_places GROUP BY row_no
)
SELECT row_no, id, categories,
    coalesce(list_contains(categories, 'Uncategorized'), false) AS uncategorized
FROM incoming LEFT JOIN per_row USING (row_no)
