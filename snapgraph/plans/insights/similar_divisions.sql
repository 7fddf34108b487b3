WITH partners AS (
    SELECT division, organization, count(*) OVER (PARTITION BY division) AS size
    FROM pairs QUALIFY size >= 5
)
SELECT a.division AS division_a, b.division AS division_b, count(*) AS n_shared,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM partners a JOIN partners b ON a.organization = b.organization AND a.division < b.division
GROUP BY a.division, b.division, a.size, b.size
HAVING 10 * count(*) >= 3 * (a.size + b.size - count(*))
