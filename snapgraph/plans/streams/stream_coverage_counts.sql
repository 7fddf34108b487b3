SELECT upload_id, field, coalesce(category, 'Uncategorized') AS category, count(*) AS n_mentions
FROM field_mentions LEFT JOIN lookup USING (field) WHERE source = 'history' GROUP BY ALL
