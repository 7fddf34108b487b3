SELECT date_trunc('month', created_at)::DATE AS month, label, count(*) AS n_issues,
    sum(len(new_ids))::BIGINT AS n_new, sum(len(removed_ids))::BIGINT AS n_removed,
    sum(len(changed_rows))::BIGINT AS n_changed
FROM (SELECT *, unnest(labels) AS label FROM issues) GROUP BY month, label
