SELECT edb, cause_normalised,
    count(*) AS faults,
    quantile_cont(duration_minutes, 0.50) AS p50_minutes,
    quantile_cont(duration_minutes, 0.90) AS p90_minutes,
    quantile_cont(duration_minutes, 0.99) AS p99_minutes,
    count(*) FILTER (duration_minutes <= 60) AS within_1h,
    count(*) FILTER (duration_minutes <= 180) AS within_3h,
    count(*) FILTER (duration_minutes <= 1440) AS within_24h
FROM company_faults
GROUP BY edb, cause_normalised
