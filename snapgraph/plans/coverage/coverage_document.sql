SELECT category, (row_number() OVER (ORDER BY min(line_no)))::INT AS position,
    list({'name': field, 'count': n_mentions} ORDER BY line_no) AS subfields
FROM entry_counts GROUP BY category
