SELECT id, min(id) OVER alike AS first_id, count(*) OVER alike AS group_size
FROM export_records WHERE source = 'new' AND len(tracked[1].items) > 0
WINDOW alike AS (PARTITION BY [cell.key FOR cell IN tracked])
QUALIFY group_size > 1
