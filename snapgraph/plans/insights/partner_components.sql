WITH RECURSIVE reached(node_type, name, origin) AS (
    SELECT DISTINCT 'division', division, division FROM pairs
    UNION SELECT if(node_type = 'org', 'division', 'org'), neighbor, origin
    FROM reached JOIN pair_ends USING (node_type, name)
    WHERE node_type = 'division' OR neighbor > origin
), labelled AS (
    SELECT node_type, name, min(origin) AS component FROM reached GROUP BY node_type, name
)
SELECT *, count(*) FILTER (node_type = 'division') OVER island AS n_divisions,
    count(*) FILTER (node_type = 'org') OVER island AS n_organizations
FROM labelled WINDOW island AS (PARTITION BY component)
