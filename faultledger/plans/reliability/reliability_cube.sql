SELECT edb, cause_normalised, month,
    count(*) AS faults,
    count(DISTINCT feeder_id) AS feeders,
    coalesce(sum(saidi_value), 0) AS total_saidi,
    coalesce(sum(saifi_value), 0) AS total_saifi,
    avg(duration_minutes) AS avg_duration_minutes
FROM company_faults
GROUP BY CUBE (edb, cause_normalised, month)
HAVING count(*) > 0
