WITH failures AS (
    SELECT DISTINCT edb, feeder_id, epoch_us(start_datetime) AS start_us
    FROM faults WHERE edb IS NOT NULL AND feeder_id IS NOT NULL
), spaced AS (
    SELECT edb, feeder_id,
        (lead(start_us) OVER timeline - start_us) / 3600e6 AS gap_hours,
        count(*) OVER (timeline RANGE BETWEEN CURRENT ROW AND 720 * 3600000000 - 1 FOLLOWING) AS in_30_days
    FROM failures
    WINDOW timeline AS (PARTITION BY edb, feeder_id ORDER BY start_us)
)
SELECT edb, feeder_id,
    count(*) AS failures,
    median(gap_hours) AS median_gap_hours,
    count(*) FILTER (gap_hours <= 24) AS repeats_within_24h,
    max(in_30_days) AS max_in_30_days
FROM spaced
GROUP BY edb, feeder_id
