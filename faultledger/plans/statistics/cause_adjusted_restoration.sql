WITH RECURSIVE fits AS (
    SELECT 0 AS step, edb, cause_normalised, ln(duration_minutes) AS y, 0e0 AS company_effect FROM company_faults
    UNION ALL
    SELECT step + 1, edb, cause_normalised, y, avg(y - cause_effect) OVER (PARTITION BY edb)
    FROM (
        SELECT *, avg(y - company_effect) OVER (PARTITION BY cause_normalised) AS cause_effect
        FROM fits WHERE step < 10
    )
)
SELECT edb,
    count(*) AS faults,
    exp(avg(y) - (SELECT avg(y) FROM fits WHERE step = 0)) AS raw_factor,
    exp(any_value(company_effect)) AS adjusted_factor
FROM fits
WHERE step = 10
GROUP BY edb
