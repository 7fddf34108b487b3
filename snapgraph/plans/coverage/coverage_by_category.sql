SELECT category, count(*) AS n_fields, sum(n_mentions)::BIGINT AS total,
    count(*) FILTER (n_mentions = 0) AS n_gaps,
    coalesce(avg(nullif(n_mentions, 0)), 0) AS mean_covered,
    0.55 + 0.45::DOUBLE * total / greatest(1, max(total) OVER ()) AS intensity
FROM entry_counts GROUP BY category
