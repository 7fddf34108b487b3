SELECT field, arg_max(category, line_no) AS category, max(line_no) AS line_no,
    count(*) AS n_entries, count(DISTINCT category) AS n_categories
FROM entries GROUP BY field
