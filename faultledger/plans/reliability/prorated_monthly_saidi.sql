WITH spread AS (
    SELECT edb, saidi_value, start_utc,
        make_timestamp(epoch_us(end_datetime)) AS end_utc,
        unnest(range(date_trunc('month', start_utc), end_utc, INTERVAL 1 MONTH)) AS first_day
    FROM outages WHERE edb IS NOT NULL
), parts AS (
    SELECT *,
        epoch_us(least(end_utc, first_day + INTERVAL 1 MONTH)) - epoch_us(greatest(start_utc, first_day))
            AS part_us
    FROM spread
)
SELECT edb, strftime(first_day, '%Y-%m') AS month,
    count(*) AS outages,
    sum(part_us) / 60e6 AS outage_minutes,
    sum(coalesce(saidi_value, 0) * part_us / (epoch_us(end_utc) - epoch_us(start_utc))) AS prorated_saidi
FROM parts
GROUP BY edb, first_day
