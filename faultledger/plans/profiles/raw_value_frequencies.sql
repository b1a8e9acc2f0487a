SELECT 'disc_yr' AS column_name, disc_yr::VARCHAR AS raw_value, count(*) AS row_count
FROM records WHERE disc_yr IS NOT NULL GROUP BY disc_yr
UNION ALL
SELECT 'planned_or_unplanned', planned_or_unplanned, count(*) FROM records GROUP BY planned_or_unplanned
UNION ALL
SELECT 'cause', cause, count(*) FROM records WHERE cause IS NOT NULL GROUP BY cause
