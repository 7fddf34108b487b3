WITH divisions AS (
    SELECT DISTINCT division.text AS division FROM incoming WHERE division.text IS NOT NULL
), grid AS (
    SELECT division, unnest((SELECT list(line_no) FROM entries)) AS line_no FROM divisions
), counts AS (
    SELECT division, field, count(*) AS n FROM field_mentions WHERE source = 'new' GROUP BY ALL
)
SELECT division, category, coalesce(sum(n), 0)::BIGINT AS total, count(n) AS n_covered,
    count(*) - count(n) AS n_gaps
FROM grid JOIN entries USING (line_no) LEFT JOIN counts USING (division, field)
GROUP BY division, category
