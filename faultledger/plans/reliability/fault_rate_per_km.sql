WITH lines AS (
    SELECT * FROM figures WHERE measure = 'line_km' AND amount > 0
), networks AS (
    SELECT edb, disc_yr, count(*) AS feeders, sum(amount) AS line_km FROM lines GROUP BY edb, disc_yr
), tallies AS (
    SELECT edb, disc_yr, count(amount) AS matched, count(*) - count(amount) AS unmatched
    FROM faults LEFT JOIN lines USING (edb, disc_yr, feeder_id) GROUP BY edb, disc_yr
)
SELECT edb, disc_yr, feeders, line_km,
    coalesce(matched, 0) AS faults,
    coalesce(unmatched, 0) AS unmatched_faults,
    100 * coalesce(matched, 0) / line_km AS faults_per_100km
FROM networks LEFT JOIN tallies USING (edb, disc_yr)
