SELECT line_no, category, field,
    count(*) FILTER (source = 'old') AS old_count, count(*) FILTER (source = 'new') AS new_count,
    CASE WHEN old_count + new_count = 0 THEN 'gap' WHEN old_count = 0 THEN 'gap_closed'
         WHEN new_count = 0 THEN 'gap_opened' WHEN new_count > old_count THEN 'up'
         WHEN new_count < old_count THEN 'down' ELSE 'same' END AS state
FROM entries LEFT JOIN (FROM field_mentions WHERE source IN ('old', 'new')) USING (field)
GROUP BY line_no, category, field
