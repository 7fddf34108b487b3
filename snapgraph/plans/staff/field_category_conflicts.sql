SELECT field, first_row_no, shown.category AS shown_category,
    coalesce(lookup.category, 'Uncategorized') AS taxonomy_category
FROM shown_categories shown LEFT JOIN lookup USING (field)
WHERE shown_category <> taxonomy_category
