SELECT field, count(*) AS n_mentions, count(DISTINCT row_no) AS n_rows, min(row_no) AS first_row_no
FROM field_mentions ANTI JOIN entries USING (field)
WHERE source = 'new' AND NOT plain GROUP BY field
