WITH grid AS (
    SELECT upload_id, unnest((SELECT list(line_no) FROM entries)) AS line_no FROM uploads
), counts AS (
    SELECT upload_id, line_no, category, count(row_no) AS n,
        lag(count(row_no)) OVER (PARTITION BY line_no ORDER BY upload_id) AS earlier
    FROM grid JOIN entries USING (line_no)
    LEFT JOIN (FROM field_mentions WHERE source = 'history') USING (upload_id, field)
    GROUP BY upload_id, line_no, category
)
SELECT upload_id, category, sum(n)::BIGINT AS total, count(*) FILTER (n = 0) AS n_gaps,
    sum(n - earlier)::BIGINT AS total_change,
    sum((earlier = 0)::INT * (n > 0)::INT)::BIGINT AS n_closed,
    sum((earlier > 0)::INT * (n = 0)::INT)::BIGINT AS n_opened
FROM counts GROUP BY upload_id, category
