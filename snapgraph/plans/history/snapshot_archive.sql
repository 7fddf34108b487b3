SELECT upload_id, count(row_no) AS n_lines, count(DISTINCT id) AS n_records,
    count(row_no) - count(id) AS n_invalid_id, count(id) - count(DISTINCT id) AS n_repeated_id,
    upload_id = max(upload_id) OVER () AS is_latest
FROM uploads LEFT JOIN history_lines USING (upload_id) GROUP BY upload_id
