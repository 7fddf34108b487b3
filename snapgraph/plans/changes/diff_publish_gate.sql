SELECT count(*) FILTER (change = 'new') AS n_new, count(*) FILTER (change = 'removed') AS n_removed,
    count(*) FILTER (change = 'changed') AS n_changed, count(*) FILTER (collision) AS n_collisions,
    count(*) FILTER (change IS NULL) AS n_unchanged,
    coalesce(sum(len(changed_columns)), 0)::BIGINT AS n_field_changes,
    count(change) = 0 AS is_empty, n_removed + n_collisions > 0 AS has_warnings,
    n_collisions = 0 AS publishable, if(publishable, 0, 2) AS exit_code,
    if(is_empty, 'no changes', concat_ws(', ', '+' || nullif(n_new, 0) || ' new',
        '-' || nullif(n_removed, 0) || ' removed', '~' || nullif(n_changed, 0) || ' updated'))
        || if(publishable, '', '!') AS headline
FROM comparison
