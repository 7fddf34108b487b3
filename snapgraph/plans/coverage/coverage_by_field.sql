SELECT *, n_mentions = 0 AS is_gap FROM entry_counts
