SELECT count(*) AS row_count,
    round_even(sum(hundredths) / count(*), 0) / 100 AS mean_minutes,
    round_even(round(stddev_samp(hundredths), 7), 0) / 100 AS std_minutes,
    min(duration_minutes) AS min_minutes,
    round_even(quantile_cont(hundredths, 0.25), 0) / 100 AS p25_minutes,
    round_even(quantile_cont(hundredths, 0.50), 0) / 100 AS p50_minutes,
    round_even(quantile_cont(hundredths, 0.75), 0) / 100 AS p75_minutes,
    max(duration_minutes) AS max_minutes
FROM outages
