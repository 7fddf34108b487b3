WITH tiles AS (
    SELECT *, coalesce(nullif(n_mentions, 0),
        greatest(1, 0.18 * avg(nullif(n_mentions, 0)) OVER (PARTITION BY category))) AS weight
    FROM entry_counts
)
SELECT line_no, category, field, n_mentions, weight,
    (row_number() OVER (PARTITION BY category ORDER BY weight DESC, line_no))::INT AS tile_rank,
    weight / sum(weight) OVER (PARTITION BY category) AS area_share
FROM tiles
