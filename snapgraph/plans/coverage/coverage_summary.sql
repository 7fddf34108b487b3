SELECT coalesce(sum(n_mentions), 0)::BIGINT AS total, count(DISTINCT category) AS n_categories,
    count(*) AS n_fields, count(*) FILTER (n_mentions > 0) AS n_covered,
    count(*) FILTER (n_mentions = 0) AS n_gaps, coalesce(max(n_mentions), 0) AS max_count,
    coalesce(avg(nullif(n_mentions, 0)), 0) AS mean_covered
FROM entry_counts
