WITH nodes AS (
    SELECT 'field' AS node_type, field AS name, category FROM shown_categories
    UNION SELECT 'staff', contact, NULL FROM staff_mentions
    UNION SELECT 'division', division, NULL FROM staff_mentions
)
SELECT *, row_number() OVER (PARTITION BY node_type ORDER BY category, name) - 1 AS tier_rank,
    count(*) OVER (PARTITION BY node_type) AS tier_size
FROM nodes
