WITH tallies AS (
    SELECT edb, disc_yr, feeder_id, count(*) AS tally
    FROM company_faults WHERE cause_normalised = 'Defective Equipment' GROUP BY ALL
)
SELECT floor(age.amount / 10) * 10 AS age_from_years,
    count(*) AS feeder_years,
    sum(line.amount) AS line_km,
    coalesce(sum(tally), 0)::BIGINT AS faults,
    100 * coalesce(sum(tally), 0) / line_km AS faults_per_100km
FROM figures AS line
JOIN figures AS age USING (edb, disc_yr, feeder_id)
LEFT JOIN tallies USING (edb, disc_yr, feeder_id)
WHERE line.measure = 'line_km' AND line.amount > 0 AND age.measure = 'asset_age_years' AND age.amount >= 0
GROUP BY age_from_years
