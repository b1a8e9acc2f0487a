WITH names AS (
    SELECT edb, count(*) AS row_count,
        regexp_replace(lower(edb), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS folded
    FROM records WHERE edb IS NOT NULL GROUP BY edb
), usual AS (
    SELECT DISTINCT ON (folded) * FROM names ORDER BY row_count DESC, edb
)
SELECT names.edb, names.row_count, usual.edb AS usual_edb, usual.row_count AS usual_row_count
FROM names JOIN usual USING (folded) WHERE names.edb <> usual.edb
