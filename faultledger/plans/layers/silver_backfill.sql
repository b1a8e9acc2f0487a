SELECT snapshot_date,
    sum(copies)::BIGINT AS bronze_rows,
    sum(copies - 1)::BIGINT AS duplicates_removed,
    count(*) FILTER (length_us IS NULL OR length_us <= 300000) AS invalid_removed,
    count(*) FILTER (length_us > 300000) AS silver_rows
FROM (
    SELECT *, epoch_us(end_datetime) - epoch_us(start_datetime) AS length_us, count(*) AS copies
    FROM snapshots GROUP BY ALL
)
GROUP BY snapshot_date
