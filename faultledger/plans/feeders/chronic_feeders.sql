SELECT edb, feeder_id,
    count(*) FILTER (is_full) AS full_years_listed,
    count(*) FILTER (NOT is_full) AS part_years_listed,
    min(reporting_year) AS first_year,
    max(reporting_year) AS last_year,
    sum(yearly_faults)::BIGINT AS faults,
    full_years_listed >= 2 AS is_chronic
FROM (
    SELECT edb, feeder_id, reporting_year, count(*) AS yearly_faults
    FROM faults WHERE edb IS NOT NULL AND feeder_id IS NOT NULL GROUP BY edb, feeder_id, reporting_year
    QUALIFY count(*) OVER (PARTITION BY edb, reporting_year ORDER BY yearly_faults DESC) <= 10
)
JOIN coverage USING (reporting_year)
GROUP BY edb, feeder_id HAVING count(*) >= 2
