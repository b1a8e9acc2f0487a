WITH RECURSIVE banded AS (
    SELECT edb, cause_normalised,
        len([top FOR top IN [30, 60, 180, 360] IF duration_minutes > top]) AS band,
        count(*) AS tally
    FROM company_faults GROUP BY edb, cause_normalised, band
), known AS (
    SELECT DISTINCT cause_normalised FROM banded WHERE cause_normalised <> 'Unknown'
), unexplained AS (
    SELECT edb, band, tally FROM banded WHERE cause_normalised = 'Unknown'
), likelihoods AS (
    SELECT cause_normalised, band,
        (coalesce(sum(tally), 0) + 1) / (sum(sum(tally)) OVER (PARTITION BY cause_normalised) + 5) AS likelihood
    FROM (SELECT cause_normalised, unnest(range(5)) AS band FROM known)
    LEFT JOIN banded USING (cause_normalised, band)
    GROUP BY cause_normalised, band
), weights AS (
    SELECT DISTINCT 0 AS step, edb, cause_normalised, 1e0 AS weight FROM unexplained JOIN likelihoods USING (band)
    UNION ALL
    SELECT step + 1, edb, cause_normalised, sum(tally * share)
    FROM (
        SELECT *, weight * likelihood / sum(weight * likelihood) OVER (PARTITION BY edb, band) AS share
        FROM weights JOIN unexplained USING (edb) JOIN likelihoods USING (cause_normalised, band)
        WHERE step < 20
    )
    GROUP BY step, edb, cause_normalised
)
SELECT edb, cause_normalised, weight AS estimated_faults FROM weights WHERE step = 20
