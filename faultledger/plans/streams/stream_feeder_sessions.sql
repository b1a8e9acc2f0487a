WITH marked AS (
    SELECT edb, feeder_id, start_datetime, saidi_value,
        epoch_us(start_datetime)
            - epoch_us(lag(start_datetime) OVER (PARTITION BY edb, feeder_id ORDER BY start_datetime)) AS gap_us
    FROM faults WHERE edb IS NOT NULL AND feeder_id IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (gap_us > 6 * 3600e6) OVER (PARTITION BY edb, feeder_id ORDER BY start_datetime)
            AS episode
    FROM marked
)
SELECT edb, feeder_id,
    min(start_datetime) AS first_start,
    max(start_datetime) AS last_start,
    count(*) AS faults,
    coalesce(sum(saidi_value), 0) AS total_saidi
FROM numbered
GROUP BY edb, feeder_id, episode
