WITH draft AS (
    SELECT field, arg_max(category, line_no) AS category
    FROM all_entries WHERE source = 'draft' GROUP BY field
)
SELECT row_no, id,
    list_sort(list(DISTINCT coalesce(lookup.category, 'Uncategorized'))) AS old_categories,
    list_sort(list(DISTINCT coalesce(draft.category, 'Uncategorized'))) AS new_categories
FROM field_mentions LEFT JOIN lookup USING (field) LEFT JOIN draft USING (field)
WHERE source = 'new' AND NOT plain
GROUP BY row_no, id HAVING old_categories <> new_categories
