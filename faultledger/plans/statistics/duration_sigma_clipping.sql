WITH RECURSIVE passes AS (
    SELECT cause_normalised, count(*) AS faults, 0 AS rounds, list(duration_minutes) AS durations
    FROM categorised WHERE is_unplanned GROUP BY cause_normalised
    UNION ALL
    SELECT cause_normalised, faults, rounds + 1, list(minutes) FILTER (NOT is_far)
    FROM (
        SELECT *,
            abs(ln(minutes) - avg(ln(minutes)) OVER cause) > 3 * stddev_samp(ln(minutes)) OVER cause AS is_far
        FROM (SELECT cause_normalised, faults, rounds, unnest(durations) AS minutes FROM passes)
        WINDOW cause AS (PARTITION BY cause_normalised)
    )
    GROUP BY cause_normalised, faults, rounds
    HAVING bool_or(is_far) AND min(minutes) < max(minutes)
)
SELECT cause_normalised, faults, len(durations) AS kept, rounds,
    list_avg(durations) AS mean_minutes,
    list_min(durations) AS min_minutes,
    list_max(durations) AS max_minutes
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY cause_normalised)
