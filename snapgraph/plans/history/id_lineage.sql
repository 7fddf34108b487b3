WITH RECURSIVE renumberings AS (
    SELECT min(id) AS a, max(id) AS b
    FROM (SELECT *, coalesce(new_cells, old_cells) AS cells FROM steps)
    WHERE change IN ('new', 'removed') AND len(cells[1].items) > 0
    GROUP BY upload_id, [cell.key FOR cell IN cells]
    HAVING count(*) = 2 AND count(DISTINCT change) = 2
), arcs AS (
    SELECT a, b FROM renumberings UNION SELECT b, a FROM renumberings
), reached(id, other) AS (
    SELECT a, b FROM arcs UNION SELECT id, b FROM reached JOIN arcs ON a = other
)
SELECT id, min(other) AS lineage_id, count(*) AS n_ids FROM reached GROUP BY id
