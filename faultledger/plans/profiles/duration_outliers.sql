SELECT edb, start_datetime, end_datetime, duration_minutes, cause_normalised, count(*) OVER () AS outlier_count
FROM categorised
WHERE duration_minutes > 10000
