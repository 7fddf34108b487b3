WITH shares AS (
    SELECT division, organization, row_no, sum(weight)::BIGINT AS repeats
    FROM links WHERE division <> '' GROUP BY ALL
), details AS (
    SELECT row_no, [if(cell.text = 'nan', '', cell.display) FOR cell IN tracked] AS shown
    FROM incoming
)
SELECT division, organization, row_no,
    row_number() OVER (PARTITION BY division, organization ORDER BY row_no) AS entry_no, repeats,
    shown[9] AS contact, shown[3] AS programs, shown[5] AS status, shown[7] AS science_fields
FROM shares JOIN details USING (row_no)
