WITH tiles AS (
    SELECT *,
        coalesce(nullif(n_mentions, 0), greatest(1, 0.18 * avg(nullif(n_mentions, 0)) OVER ()))
        AS weight
    FROM entry_counts
), totals AS (
    SELECT category, fsum(weight) AS category_weight,
        (row_number() OVER (ORDER BY round(fsum(weight), 9) DESC, min(line_no)))::INT
            AS category_rank
    FROM tiles GROUP BY category
)
SELECT line_no, category, field, weight,
    (row_number() OVER (PARTITION BY category ORDER BY weight DESC, line_no))::INT AS tile_rank,
    category_weight, category_rank, nullif(n_mentions, 0) / max(n_mentions) OVER () AS intensity
FROM tiles JOIN totals USING (category)
