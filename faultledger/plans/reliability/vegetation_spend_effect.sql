WITH lines AS (
    SELECT edb, disc_yr, feeder_id, amount AS km, count(*) FILTER (cause_normalised = 'Vegetation') AS tally
    FROM figures LEFT JOIN company_faults USING (edb, disc_yr, feeder_id)
    WHERE measure = 'line_km' AND amount > 0
    GROUP BY ALL
)
SELECT pow(2, floor(log2(amount / this_year.km))) AS spend_per_km_from,
    count(*) AS feeder_years,
    100 * sum(this_year.tally) / sum(this_year.km) AS faults_per_100km,
    100 * sum(next_year.tally) / sum(next_year.km) AS next_year_faults_per_100km
FROM figures
JOIN lines AS this_year USING (edb, disc_yr, feeder_id)
JOIN (SELECT * REPLACE (disc_yr - 1 AS disc_yr) FROM lines) AS next_year USING (edb, disc_yr, feeder_id)
WHERE measure = 'vegetation_spend' AND amount > 0
GROUP BY spend_per_km_from
