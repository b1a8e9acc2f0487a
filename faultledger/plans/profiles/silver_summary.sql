SELECT count(*) AS total_records,
    count(DISTINCT edb) AS companies,
    min(start_utc)::DATE AS first_date,
    max(start_utc)::DATE AS last_date,
    round_even(sum(hundredths) / (10 * count(*)), 0) / 10 AS avg_duration_minutes,
    count(*) FILTER (is_unplanned) AS unplanned_events,
    round_even(1000 * unplanned_events / nullif(count(*), 0), 0) / 1000 AS unplanned_share
FROM outages
